"""Identifier helpers: network prefixes, stop codes and file stems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def network_code(line_id: Column) -> Column:
    """Network code of a line or stop id: its first three characters."""
    return F.substring(line_id, 1, 3)


def local_code(stop_id: Column) -> Column:
    """Part of an id after its first ``:`` and before any second one; empty without ``:``."""
    return F.split_part(stop_id, F.lit(":"), F.lit(2))


def pad_stop_code(stop_id: Column) -> Column:
    """Timetable stop id to network stop code: first four characters, left-padded with zeros.

    ``7`` becomes ``0007`` and ``12345`` becomes ``1234``, as the warehouse's
    four-character cast does.
    """
    return F.lpad(F.substring(stop_id.cast("string"), 1, 4), 4, "0")


def file_stem(path: Column) -> Column:
    """File name after its last ``/`` up to its first ``.``: the surveyed line."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1)
