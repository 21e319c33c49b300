"""Reading cohort folders of .xlsx workbooks (all workbook content here is made up for the test)."""

import logging
import os
import zipfile
from types import SimpleNamespace

import pytest

from insolelab.plans import store_jobs
from insolelab.plans.cohort_pipeline import CohortData
from insolelab.plans.reference_sql import FEATURE_TABLES
from insolelab.schema import PRESSURE_CHANNELS, SENSORS, TEMPERATURE_CHANNELS
from insolelab.sources import workbook_files
from tests.conftest import compare_with_sql, data_dir

HEADER = ["ID", "Time", "Date", *[f"{s.upper()}-T" for s in SENSORS], "Env-T", *[f"{s.upper()}-P" for s in SENSORS]]


def _col(i):
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def write_xlsx(path, rows, inline=False, omit=()):
    """A minimal workbook: one sheet; strings shared or inline; cells in ``omit`` (row, col) left out."""
    shared = []
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            if (r, c) in omit or v is None:
                continue
            ref = f"{_col(c)}{r}"
            if isinstance(v, str):
                if inline:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                else:
                    shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(sheet_rows)}'
                                               f'</sheetData></worksheet>')
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{items}</sst>')


def _samples(n, base):
    return [[i, f"12:00:{i:02d}", "2024-03-01", *[base + i] * 8, 21.0, *[100 + i] * 8] for i in range(1, n + 1)]


@pytest.fixture
def folder(scratch):
    root = os.path.join(scratch, "cohorts")
    write_xlsx(f"{root}/control_group/same.xlsx", [HEADER] + _samples(3, 30))
    write_xlsx(f"{root}/diabetics/same.xlsx", [HEADER] + _samples(3, 31), inline=True)
    write_xlsx(f"{root}/diabetics/gap.XLSX", [HEADER] + _samples(2, 32), omit={(2, 5)})
    write_xlsx(f"{root}/diabetics/archive/old.xlsx", [HEADER] + _samples(2, 40))
    with open(f"{root}/diabetics/notes.txt", "w") as f:
        f.write("not a workbook")
    return root


def test_folder_to_features(spark, folder, caplog):
    cohorts = spark.createDataFrame(
        [("control_group", 0.0, "c"), ("diabetics", 1.0, "d"), ("missing", 2.0, "m")],
        "folder string, label double, description string",
    )
    with caplog.at_level(logging.WARNING):
        data = CohortData.from_workbook_folder(spark, folder, cohorts)
        recordings = {(r.folder, r.file_name): r.label for r in data.recordings.collect()}
        data.recordings_fit_broadcast
    assert recordings == {("control_group", "same.xlsx"): 0.0, ("diabetics", "same.xlsx"): 1.0,
                          ("diabetics", "gap.XLSX"): 1.0, ("diabetics", "notes.txt"): 1.0}
    assert any("missing" in m for m in caplog.messages)
    rows = data.scanned.collect()
    by_file = {}
    names = {r.recording_id: r.file_name + r.folder for r in data.recordings.collect()}
    for r in rows:
        by_file.setdefault(names[r.recording_id], []).append(r)
    assert len(by_file["same.xlsxcontrol_group"]) == 3 and len(by_file["same.xlsxdiabetics"]) == 3
    shared = sorted((r.row_no, r.sample_time, r.mtk1_t) for r in by_file["same.xlsxcontrol_group"])
    inline = sorted((r.row_no, r.sample_time, r.mtk1_t - 1) for r in by_file["same.xlsxdiabetics"])
    assert shared == inline
    gap = {r.row_no: r for r in by_file["gap.XLSXdiabetics"]}
    # Row 2 of the sheet is data row 1; column 5 (mtk3_t) is omitted there.
    assert gap[1].mtk3_t is None and gap[1].mtk4_t == 33.0 and gap[1].c_p == 101.0
    assert gap[2].mtk3_t == 34.0
    features = {names[r.recording_id]: r for r in data.temperature_features().collect()}
    assert set(features) == {"same.xlsxcontrol_group", "same.xlsxdiabetics", "gap.XLSXdiabetics"}
    assert features["same.xlsxcontrol_group"].mtk1_mean == 32.0


def test_decoder_reads_header_by_name(tmp_path):
    path = tmp_path / "w.xlsx"
    reordered = ["Date", "ID", "Time", *HEADER[3:]]
    write_xlsx(str(path), [reordered, ["2024-01-01", 7, "0.5", *[1.5] * 8, 20.0, *[2.5] * 8]])
    batches = list(workbook_files.decode_workbook(5, path.read_bytes()))
    row = SimpleNamespace(**batches[0].to_pylist()[0])
    assert (row.sample_id, row.sample_time, row.sample_date) == (7, "0.5", "2024-01-01")
    assert [getattr(row, c) for c in TEMPERATURE_CHANNELS] == [1.5] * 8 and [getattr(row, c) for c in PRESSURE_CHANNELS] == [2.5] * 8


def _bytes(tmp_path, name, rows, **options):
    write_xlsx(str(tmp_path / name), rows, **options)
    return (tmp_path / name).read_bytes()


def test_table_of_files(spark, tmp_path, scratch):
    good = _bytes(tmp_path, "good.xlsx", [HEADER, *_samples(2, 30), [None] * 20, *_samples(1, 40)])
    files = [
        (1, "diabetics/good.xls", good),
        (2, "control_group/cut.xlsx", good[: len(good) // 2]),
        (3, "control_group/~$lock.xlsx", b"made-up lock file"),
        (4, "diabetics/archive/old.xlsx", good),
        (5, "Diabetics/other.xlsx", good),
        (6, "control_group/header.xlsx", _bytes(tmp_path, "header.xlsx", [HEADER])),
        (7, "control_group/empty.xlsx", b""),
    ]
    spark.createDataFrame(files, "recording_id long, path string, content binary").write.parquet(f"{scratch}/in/workbook_files.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/cohorts.parquet").write.parquet(f"{scratch}/in/cohorts.parquet")
    rows = store_jobs.workbook_decode(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert sorted((r.recording_id, r.row_no, r.mtk1_t) for r in rows) == [(1, 1, 31.0), (1, 2, 32.0), (1, 3, 41.0)]
    unreadable = spark.read.orc(f"{scratch}/out/unreadable_files").collect()
    assert {r.path for r in unreadable} == {files[k][1] for k in (1, 2, 6)}
    stored = store_jobs.import_workbooks(spark, f"{scratch}/in", f"{scratch}/tables").collect()
    assert {(r.recording_id, r.modality, r.label) for r in stored} == {(1, "temperature", 1.0), (1, "pressure", 1.0)}
    with pytest.raises(FileExistsError):
        store_jobs.import_workbooks(spark, f"{scratch}/in", f"{scratch}/tables")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_import_equals_the_build_from_decoded_rows(spark, folder, scratch):
    source = data_dir(folder)
    store_jobs.workbook_decode(spark, source).toPandas().to_parquet(f"{scratch}/sheet_rows.parquet")
    spark.read.parquet(f"{source}/cohorts.parquet").toPandas().to_parquet(f"{scratch}/cohorts.parquet")
    workbook_files.listing_from_table(spark.read.parquet(f"{source}/workbook_files.parquet")).toPandas().to_parquet(
        f"{scratch}/workbooks.parquet")
    assert compare_with_sql(store_jobs.import_workbooks(spark, source), scratch, FEATURE_TABLES)
