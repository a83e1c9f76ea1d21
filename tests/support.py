"""Helpers for building test data and comparing results."""

import importlib
import importlib.util
import io
import json
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from doorknock.jobs import JOBS
from doorknock.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIP_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_session(temp_dir: Path) -> SparkSession:
    """Create a local session that retries failed tasks once and uses a non-UTC time zone to expose time zone bugs."""
    spark = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class TableBuilder:
    """Builder for a test data directory with one subdirectory of Parquet files per table."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        for table_name in SCHEMAS:
            (folder / f"{table_name}.parquet").mkdir(parents=True)
            self.add(table_name, [])

    def add(self, table_name: str, records: Iterable[dict]) -> Path:
        """Append records to a table as a new Parquet file and return its path. Missing columns default to null."""
        columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        table_dir = self.folder / f"{table_name}.parquet"
        path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        # Write to a staging file and rename atomically so a running stream never reads a partial file.
        pq.write_table(
            pa.Table.from_pylist(list(records), schema), self.folder / "arriving"
        )
        return (self.folder / "arriving").rename(path)

    def add_rows(self, table_name: str, columns: str, values: Iterable[tuple]) -> Path:
        """Append tuples to a table as a new Parquet file. `columns` is a space-separated list of column names."""
        return self.add(
            table_name, (dict(zip(columns.split(), row, strict=True)) for row in values)
        )


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after 2025-03-03 00:00 UTC (a Monday)."""
    return datetime(2025, 3, 3, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_job_sql(job_name: str) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return pa.table(connection.sql(query))


def rows(result: DataFrame | pa.Table, columns: str | None = None) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first, optionally selecting the space-separated `columns`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns.split()) if columns else table
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts, in any order."""
    actual = Counter(actual)
    expected = Counter(expected)
    assert not (
        actual - expected or expected - actual
    ), f"unexpected: {list(actual - expected)[:3]}\nmissing: {list(expected - actual)[:3]}"


def item(name, address=None, phone=None, category=None, *extras) -> list:
    """Build a search result item with each field at its expected index and any extras appended."""
    fields = [None] * 184
    fields[13], fields[14], fields[178], fields[183] = (
        [category],
        [None] * 11 + [name],
        [[phone]],
        [None, [address]],
    )
    return [*fields, *extras]


def state(items: list, path: tuple[int, ...] = (3, 1, 0, 3)) -> list:
    """Build a page state with `items` nested at the given index path."""
    for index in reversed(path):
        items = [None] * index + [items]
    return items


def page(page_state: list | None = None, labels: Iterable[str] = ()) -> str:
    """Build search page HTML with optional embedded state and one card per label."""
    script = (
        ""
        if page_state is None
        else f"window.APP_INITIALIZATION_STATE={json.dumps(page_state)};"
    )
    cards = "".join(
        f'<a aria-label="{escape(label, {chr(34): "&quot;"})}"></a>' for label in labels
    )
    return f"<html><script>{script}window.APP_FLAGS=[];</script>{cards}</html>"


def make_panel_html(address: str | None, phone: str = "", website: str = "") -> str:
    """Build detail panel HTML, omitting the address button if `address` is None."""
    button = (
        ""
        if address is None
        else f'<button data-item-id="address">{escape(address)}</button>'
    )
    link = f'<a data-item-id="authority" href="{website}">Website</a>'
    return f'{button}<button data-item-id="phone:tel">{phone}</button>{link}'


def make_workbook_from_xml(*sheets: str, shared: Iterable[str] = ()) -> bytes:
    """Build an XLSX workbook from each sheet's row XML (in tab order) and the shared strings XML.

    Worksheet parts are numbered in reverse tab order to simulate a user reordering the tabs.
    """

    def build_relationships_xml(targets: dict[str, tuple[str, str]]) -> str:
        elements = (
            f'<Relationship Id="{i}" Type="{RELATIONSHIP_NAMESPACE}/{t}" Target="{p}"/>'
            for i, (t, p) in targets.items()
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheet_ids = range(len(sheets), 0, -1)
    tabs = "".join(
        f'<sheet name="Tab {sheet_id}" sheetId="{sheet_id}" r:id="s{sheet_id}"/>'
        for sheet_id in sheet_ids
    )
    targets = {
        f"s{sheet_id}": ("worksheet", f"/xl/worksheets/sheet{sheet_id}.xml")
        for sheet_id in sorted(sheet_ids)
    }
    parts = {
        "_rels/.rels": build_relationships_xml(
            {"w": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SHEET_NAMESPACE}" xmlns:r="{RELATIONSHIP_NAMESPACE}"><sheets>{tabs}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            {**targets, "t": ("sharedStrings", "sharedStrings.xml")}
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SHEET_NAMESPACE}">{"".join(f"<si>{s}</si>" for s in shared)}</sst>',
    }
    for sheet_id, sheet in zip(sheet_ids, sheets):
        parts[f"xl/worksheets/sheet{sheet_id}.xml"] = (
            f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{sheet}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_workbook(sheet_rows: Iterable[Iterable[str | None]]) -> bytes:
    """Build a single-sheet XLSX workbook from rows of text cells."""
    xml = []
    for row_number, row in enumerate(sheet_rows, 1):
        cells = (
            f'<c r="{chr(65 + column)}{row_number}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for column, text in enumerate(row)
            if text is not None
        )
        xml.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    return make_workbook_from_xml("".join(xml))
