"""SentencePiece encoding and decoding with a table of distinct words.

No piece of the supported models spans the end of one word and the marker of the
next, so a text's ids are its words' ids in order. Each task segments a distinct
marked word once, keeps its ids in a table, and joins them back by position. The
table stays with its task: joining every word of a corpus to one shared table
would shuffle many times the bytes of the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from railyard.llm.batches import map_batches, schema_with, slices, texts, with_columns

MARK = "▁"
#: Distinct words that a task holds before it starts a new table.
TABLE_WORDS = 200_000


class WordTable(dict):
    """Marked word -> its place in the table; ids of all words lie in one array."""

    def __init__(self, processor):
        super().__init__()
        self.processor = processor
        self.mark_id = processor.piece_to_id(MARK)
        self.new: list[str] = []
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place

    def segment_new(self) -> None:
        """Segment words met since the last call. The library adds the first marker itself."""
        if self.new:
            found = self.processor.encode([w[1:] for w in self.new], num_threads=1)
            found = [ids if word != " " else [self.mark_id] for word, ids in zip(self.new, found)]
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in found])])
            self.new = []

    def joined(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at ``places`` in order, and where each word's ids end."""
        starts = self.ends[places]
        sizes = self.ends[places + 1] - starts
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], ends


def _processor(model: bytes):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def check_model(model: bytes) -> None:
    """Raise if words of this model can't be segmented on their own.

    That needs no piece with a marker after other characters, and a normalizer that
    keeps texts as they are but for one marker put in front.
    """
    sp = _processor(model)
    crossing = [p for p in map(sp.id_to_piece, range(sp.get_piece_size())) if MARK in p.lstrip(MARK)]
    # Texts that common normalizers change: full-width and joined letters, runs of blanks.
    probe = " Ａ  ﬁ\t"
    if crossing or sp.decode(sp.encode(probe)) != probe:
        raise ValueError(f"the model's pieces or normalizer cross word markers: {crossing[:5]}")


def encode(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids",
           decoded_col: str | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text in ``ids_col``; with ``decoded_col``, also what they decode to.

    Null and empty texts get an empty list. Every row is kept, repeated ones too.
    Columns of the two names are replaced.
    """
    check_model(model)
    # A literal marker and a blank are the same to the model.
    marked = re.compile(" *[^ ]+| +")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(_processor(model))
        for batch in batches:
            for part in slices(batch, text_col):
                if len(table) > TABLE_WORDS:
                    table = WordTable(table.processor)
                words = [marked.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts(part, text_col)]
                places = np.fromiter(map(table.__getitem__, chain.from_iterable(words)), np.int64)
                table.segment_new()
                ids, ends = table.joined(places)
                bounds = np.concatenate([[0], ends])[np.cumsum([0, *map(len, words)])]
                columns = {ids_col: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))}
                if decoded_col:
                    columns[decoded_col] = _decoded(table.processor, columns[ids_col])
                yield with_columns(part, **columns)

    added = {ids_col: T.ArrayType(T.IntegerType())} | ({decoded_col: T.StringType()} if decoded_col else {})
    return map_batches(docs, run, schema_with(docs.schema, **added))


def _decoded(processor, lists: pa.ListArray) -> pa.Array:
    ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    parts = np.split(lists.flatten().to_numpy(), ends[:-1]) if len(ends) else []
    return pa.array([processor.decode(x.tolist()) if len(x) else "" for x in parts], pa.string())


def decode(tokens: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``tokens`` with the text of each id list in ``text_col`` (replaced if it exists); null ids give empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = _processor(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield with_columns(part, **{text_col: _decoded(sp, part.column(ids_col))})

    return map_batches(tokens, run, schema_with(tokens.schema, **{text_col: T.StringType()}))
