"""A minimal ``.xlsx`` writer for tests: inline strings and numbers only."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape


def _ref(row: int, col: int) -> str:
    letters, n = "", col + 1
    while n:
        n, rem = divmod(n - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{row + 1}"


def write_xlsx(path, sheets: dict[str, dict[tuple[int, int], str]], as_text: bool = False) -> None:
    """Write ``{sheet: {(row, col): text}}`` to a path or binary file.

    Numeric-looking text is stored as a number unless ``as_text``.
    """
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", (
            '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/'
            'package/2006/content-types"><Default Extension="xml" ContentType="application/xml"/>'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.'
            'relationships+xml"/></Types>'))
        entries, rels = [], []
        for i, (name, cells) in enumerate(sheets.items(), start=1):
            entries.append(f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/'
                        f'officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i}.xml"/>')
            rows: dict[int, list[str]] = {}
            for (r, c), value in sorted(cells.items()):
                try:
                    if as_text:
                        raise ValueError
                    float(value)
                    xml = f'<c r="{_ref(r, c)}"><v>{value}</v></c>'
                except ValueError:
                    xml = f'<c r="{_ref(r, c)}" t="inlineStr"><is><t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t></is></c>'
                rows.setdefault(r, []).append(xml)
            data = "".join(f'<row r="{r + 1}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
            zf.writestr(f"xl/worksheets/sheet{i}.xml",
                        f'<?xml version="1.0" encoding="UTF-8"?><worksheet {ns}><sheetData>{data}'
                        f'</sheetData></worksheet>')
        zf.writestr("xl/workbook.xml", f'<?xml version="1.0" encoding="UTF-8"?><workbook {ns} {rns}>'
                                       f'<sheets>{"".join(entries)}</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.'
                    'openxmlformats.org/package/2006/relationships">' + "".join(rels) + "</Relationships>")
