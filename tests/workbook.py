"""Build small Office Open XML workbooks in memory for tests."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        s = chr(65 + rem) + s
    return s


def make_xlsx(sheets: list[tuple[str, list[list]]], shared: bool = False) -> bytes:
    """A workbook with the given sheets; each row is a list of cells (None = blank).

    Strings become inline strings (or shared strings with ``shared``), numbers
    become number cells, booleans become boolean cells.
    """
    strings: list[str] = []
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        sheet_entries, rels = [], []
        for n, (name, rows) in enumerate(sheets, start=1):
            xml_rows = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, v in enumerate(row or []):
                    ref = f"{_col(c)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, bool):
                        cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
                    elif isinstance(v, (int, float)):
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                    elif shared:
                        strings.append(v)
                        cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                    else:
                        cells.append(
                            f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
                        )
                if cells:
                    xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(
                f"xl/worksheets/sheet{n}.xml",
                f'<?xml version="1.0" encoding="UTF-8"?><worksheet {_NS}><sheetData>{"".join(xml_rows)}'
                "</sheetData></worksheet>",
            )
            sheet_entries.append(f'<sheet name="{escape(name)}" sheetId="{n}" r:id="rId{n}"/>')
            rels.append(
                f'<Relationship Id="rId{n}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                f'relationships/worksheet" Target="worksheets/sheet{n}.xml"/>'
            )
        z.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0" encoding="UTF-8"?><workbook {_NS} {_R}><sheets>{"".join(sheet_entries)}'
            "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8"?><Relationships '
            'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'{"".join(rels)}</Relationships>',
        )
        if shared:
            items = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0" encoding="UTF-8"?><sst {_NS}>{items}</sst>')
    return buf.getvalue()


# The golden wide report: client Acme, blank region, sheet " Live ", received 2025-08-22 18:00.
GOLDEN_REPORT = [
    (
        " Live ",
        [
            ["Metric", "08/21-0130", "08/21 0930", "08/21_1730", "08/22-930", "Notes"],
            [" cpu ", 10, 30, 30, 50.01, "ok"],
            ["queue", 5, "n/a", 7, None, None],
            [None, None, None, None, None, None],
            [None, 1, None, None, None, None],
            ["  ", 2, None, None, None, None],
        ],
    )
]
