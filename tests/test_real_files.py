"""Reading real archives and workbooks, damaged ones among them."""

import io
import zipfile

from billforge.sources import archives, workbooks

FILES = "path string, content binary"


def packed(**entries: bytes | str) -> bytes:
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as archive:
        for name, content in entries.items():
            archive.writestr(name, content)
    return held.getvalue()


def test_lines_come_unchanged_and_bad_archives_are_listed(spark, tmp_path):
    good = packed(**{"A_1.CSV": "one|Łódź \r\n\n last\u2028line"})
    damaged = bytearray(packed(**{"c.csv": "some text"}))
    damaged[damaged.index(b"some")] ^= 1
    files = {"in/a_1.zip": good, "in/b.zip": packed(), "in/c.zip": bytes(damaged), "d.zip": b"no archive",
             "f.zip": packed(**{"f.csv": "x", "g.csv": "y"}), "g.zip": packed(**{"h.csv": "x"}), "h.zip": packed(**{"h.csv": b"\xff"}),
             "i.zip": packed(**{"i.csv": ""})}
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = archives.archive_lines(archives.read_files(spark, str(tmp_path), "*.zip")).collect()
    assert sorted((r.path, r.line_no, r.entry_name, r.line) for r in rows if r.reason is None) == [
        ("in/a_1.zip", 1, "A_1.CSV", "one|Łódź "), ("in/a_1.zip", 2, "A_1.CSV", ""), ("in/a_1.zip", 3, "A_1.CSV", " last\u2028line")]
    assert {r.path: r.reason for r in rows if r.reason} == {
        "in/b.zip": archives.NO_ENTRY, "in/c.zip": archives.UNREADABLE, "d.zip": archives.UNREADABLE,
        "f.zip": archives.MANY_ENTRIES, "g.zip": archives.WRONG_ENTRY, "h.zip": archives.UNREADABLE}


def workbook(rows: str, shared: str = "") -> bytes:
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    link = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    return packed(**{
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{link}"><sheets><sheet name="Calls &amp; more" r:id="b"/><sheet name="2" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="x"><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {main}>{shared}</sst>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main}><sheetData>{rows}</sheetData></worksheet>"})


def test_cells_of_the_first_sheet(spark):
    shared = "<si><t> padded </t></si><si><r><t>two</t></r><r><t> runs</t></r><rPh><t>hint</t></rPh></si><si><t>a_x000D_b</t></si>"
    rows = ('<row r="2"><c r="B2" t="s"><v>0</v></c><c r="AB2" t="s"><v>1</v></c><c r="AC2"/></row><row r="3"/>'
            '<row><c t="s"><v>2</v></c><c><v>2.50</v></c><c><v>1E-3</v></c><c><v>0.10000000000000001</v></c><c><v>-0.0</v></c><c><v>1200</v></c></row>')
    files = spark.createDataFrame([("a.xlsx", workbook(rows, shared)), ("b.xlsx", workbook("<row>")), ("c.xlsx", packed(x="y")),
                                   ("d.xlsx", workbook('<row><c t="s"><v>7</v></c></row>'))], FILES)
    found = workbooks.workbook_cells(files).collect()
    assert {r.workbook for r in found if r.reason == archives.UNREADABLE} == {"b.xlsx", "c.xlsx", "d.xlsx"}
    first, second = [r for r in found if r.reason is None]
    assert (first.row_no, first.sheet_name, first.sheet_count) == (2, "Calls & more", 2)
    assert first.cells == [None, " padded ", *[None] * 25, "two runs"]
    assert (second.row_no, second.cells) == (4, ["a\rb", "2.5", "0.001", "0.1", "0", "1200"])
