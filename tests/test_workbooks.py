"""Workbook decoding on small workbooks built here (the sheet contents are made up)."""

import io
import os
import zipfile

from vintagekit.plans.loads import load_releases, workbook_inputs
from vintagekit.plans.releases import draft_manifest
from vintagekit.runtime import scratch_dir
from vintagekit.sources.tables import Tables
from vintagekit.sources.workbooks import decode_folder, decode_listed, decode_tabs, read_sheet

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets: dict[str, str], shared: list[str], styles: str | None = None) -> bytes:
    names = list(sheets)
    parts = {
        "xl/workbook.xml": f'<workbook {NS} {RNS}><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names)) + "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}">' + "".join(
            f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="/xl/worksheets/s{i}.xml"/>'
            for i in range(len(names))) + "</Relationships>",
        "xl/sharedStrings.xml": f"<sst {NS}>" + "".join(
            f"<si><r><t>{s[:2]}</t></r><r><t>{s[2:]}</t></r></si>" for s in shared) + "</sst>",
    }
    if styles:
        parts["xl/styles.xml"] = styles
    for i, n in enumerate(names):
        parts[f"xl/worksheets/s{i}.xml"] = f"<worksheet {NS}><sheetData>{sheets[n]}</sheetData></worksheet>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for k, v in parts.items():
            z.writestr(k, v)
    return buf.getvalue()


STYLES = (f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="d mmm yyyy"/></numFmts>'
          '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>')
SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    '<row r="3"><c r="C3" t="inlineStr"><is><t>2026 Q1</t></is></c><c r="E3" s="1"><v>46112</v></c></row>'
    '<row r="4"><c r="A4" t="b"><v>1</v></c><c r="C4"><f>1+1</f><v>2</v></c><c r="D4"><v>119.5</v></c>'
    '<c r="F4" t="str"><v>x</v></c></row>'
    '<row r="6"><c r="B6" t="e"><v>#N/A</v></c><c r="C6" s="2"><v>46112.5</v></c></row>'
)


def test_read_sheet_positions_types_and_blank_rows():
    content = workbook({"Other": '<row r="1"><c r="A1"><v>9</v></c></row>', "Table 9": SHEET}, ["Title here"], STYLES)
    rows = read_sheet(content, "Table 9")
    assert rows == [
        ["Title here", None, None, None, None, None],
        [None] * 6,
        [None, None, "2026 Q1", None, "46112", None],
        ["TRUE", None, "2", "119.5", None, "x"],
        [None] * 6,
        [None, "#N/A", "46112.5", None, None, None],
    ]
    assert read_sheet(content) == [["9"]]


def test_decode_a_folder_on_executors(spark, tmp_path):
    for rid in ("r1", "r2"):
        with open(os.path.join(tmp_path, f"{rid}.xlsx"), "wb") as f:
            f.write(workbook({"Table 9": SHEET}, ["Title " + rid], STYLES))
    grid = decode_folder(spark, str(tmp_path), sheet="Table 9")
    got = sorted((r.release_id, r.row_idx, tuple(r.cells)) for r in grid.collect())
    assert len(got) == 12
    assert got[0] == ("r1", 0, ("Title r1", None, None, None, None, None))
    assert got[6][0] == "r2" and got[9][2][0] == "TRUE"


BROKEN = {   # made-up corruption of single cells
    "no such shared text": '<c r="A2" t="s"><v>99</v></c>',
    "no number for one": '<c r="A2" t="s"><v>x</v></c>',
    "no row number": '</row><row r="x"><c><v>1</v></c>',
}


def test_one_bad_file_stops_no_other(spark):
    good = workbook({"Other": "", "Table 9": SHEET}, ["Title here"], STYLES)
    files = [("a.xlsx", good), ("b.xlsx", good[:300]), ("c.xlsx", workbook({"Other": SHEET}, ["Title here"], STYLES)), ("unlisted.xlsx", good), ("null.xlsx", None)]
    files += [(n, workbook({"Table 9": SHEET + f'<row r="9">{cell}</row>'}, ["Title here"])) for n, cell in BROKEN.items()]
    listed = [("a", "a.xlsx", "Table 9"), ("absent", "d.xlsx", "Table 9"), *[(n, n, "Table 9") for n, _ in files[1:] if n != "unlisted.xlsx"]]
    table = spark.createDataFrame(files, "source_file string, content binary")
    grid = decode_listed(table, spark.createDataFrame(listed, "release_id string, source_file string, sheet_name string"))
    assert sorted((r.release_id, r.row_idx) for r in grid.collect()) == [("a", i) for i in range(6)]
    unread = {(r.source_file, r.sheet_name) for r in decode_tabs(table).where("row_idx is null").collect()}
    assert unread == {("b.xlsx", None), ("null.xlsx", None), ("a.xlsx", "Other"), ("unlisted.xlsx", "Other"), *[(n, "Table 9") for n in BROKEN]}


def test_empty_texts_and_impossible_dates(spark):
    cells = ('<row r="1"><c r="A1" t="inlineStr"><is><t></t></is></c><c r="B1" t="s"><v>0</v></c><c r="C1" s="1"><v>99999999999</v></c>'
             '<c r="D1" t="inlineStr"><is><t>To</t><rPh sb="0" eb="1"><t>hint</t></rPh></is></c></row>')
    assert read_sheet(workbook({"t": cells}, [""], STYLES)) == [[None, None, "99999999999", "To"]]


def test_drafted_entries_match_the_manifest(spark, sf001):
    t = Tables(spark, sf001)
    drafts = {(r.source_file, r.sheet_name): r for r in draft_manifest(spark, sf001).collect()}
    listed = {(r.source_file, r.sheet_name): r for r in t.workbook_manifest.collect()}
    both = drafts.keys() & listed.keys()
    assert both and all(drafts[k].is_listed == (k in listed) for k in drafts)
    same = [drafts[k].year == listed[k].year and drafts[k].quarter == listed[k].quarter
            and drafts[k].expected_title.startswith(listed[k].expected_title) and drafts[k].first_heading == listed[k].first_heading for k in both]
    assert sum(same) >= 0.6 * len(same)            # some listed entries are wrong about their sheet
    assert all(list(r.na_values) == sorted(set(r.na_values)) and list(r.unresolved_names) == sorted(set(r.unresolved_names)) for r in drafts.values())


def test_workbook_loads_report_files_without_a_sheet(spark, sf0001):
    t, root = Tables(spark, sf0001), scratch_dir(spark, "workbooks")
    rows = load_releases(workbook_inputs(t), out_root=root)
    decoded = {r.release_id for r in decode_listed(t.release_workbooks, t.workbook_manifest).select("release_id").distinct().collect()}
    listed = {r.release_id for r in t.workbook_manifest.select("release_id").collect()}
    found = spark.read.parquet(f"{root}/*/violations").where("check = 'missing_sheet'")
    assert {r.release_id for r in found.collect()} == listed - decoded
    assert {r.release_id for r in rows.select("release_id").distinct().collect()} <= decoded and rows.count() > 0
