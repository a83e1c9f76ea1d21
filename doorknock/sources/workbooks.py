"""Export DataFrames as Excel workbooks, written on the executors."""

import hashlib
import json
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from doorknock.sources.contact_files import HEADERS
from doorknock.sources.folders import (
    file_system,
    list_files_recursive,
    new_file,
    write_json,
)
from doorknock.sources.sheet_formats import (
    MAX_SHEET_ROWS,
    build_workbook,
    build_row_xml,
)
from doorknock.sources.stored import publish
from doorknock.workspace import (
    repartition_for_write,
    materialize,
    path_exists,
    qualify_path,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

MAX_WORKBOOK_ROWS = MAX_SHEET_ROWS - 1
_FIRST_DATA_ROW = 2

# File systems limit names to 255 bytes; this leaves room for the fixed parts of the name template.
_MAX_NAME_BYTES = 200
_STALE_SHOWN = 5

# Column-to-header mappings for each workbook type, in column order.
BATCH_HEADERS = {name: header for name, header in HEADERS.items() if name != "address"}
LISTING_HEADERS = {
    "org_name": "Organisation Name",
    "address": "Address",
    "phone": "Phone",
    "website": "Website",
    "category": "Category",
    "source": "Source",
}


class StaleWorkbooksError(FileExistsError):
    """Raised when a folder contains workbooks that a new export would not overwrite. ``files`` lists them all."""

    def __init__(self, folder: str, files: DataFrame):
        preview = ", ".join(
            row.file for row in files.orderBy("file").take(_STALE_SHOWN)
        )
        super().__init__(
            f"{folder} holds {files.count()} workbook(s) that this run would not replace, and that could be mailed "
            f"again: {preview}. Nothing was written. Take them away, choose a new output folder, or save empty batches"
        )
        self.files = files


def export_workbooks(
    df: DataFrame,
    folder: str,
    *,
    group: Sequence[str],
    name: str,
    order: str,
    headers: Mapping[str, str] = BATCH_HEADERS,
    edition: str | None = None,
) -> DataFrame:
    """Write one workbook per group and return the manifest. Group columns must not be null.

    ``name`` is a template for each workbook's path within the export. Its fields are the group columns, sanitized
    for file names, and ``digest``, a hash of the group key that disambiguates groups whose names might collide.

    Each export is written to its own subfolder and supersedes the previous one only when its manifest is
    committed, so the manifest never lists a partial export or a stale workbook. Exports with identical
    content may share an ``edition``; the later one then completes or rewrites that subfolder.
    """
    export_dir = f"{folder}/export-{edition or uuid.uuid4().hex}"
    file_of = partial(_format_workbook_path, name, group)
    return publish(
        _write(
            repartition_for_write(df, *group),
            export_dir,
            file_of,
            group,
            order,
            headers,
        ),
        f"{folder}/manifest",
    )


def replace_workbooks(
    df: DataFrame,
    folder: str,
    *,
    group: Sequence[str],
    name: str,
    order: str,
    headers: Mapping[str, str] = BATCH_HEADERS,
) -> DataFrame:
    """Like ``export_workbooks``, but for mailing batches: on success the folder contains no other workbooks.

    Each group's workbook has the same path in every run and is overwritten atomically. A group whose only row
    has a null ``order`` gets a header-only workbook. Files are never deleted, so if any stale workbook would
    remain under the folder, ``StaleWorkbooksError`` is raised before anything is written.

    ``status.json`` records whether the export is ``complete``. After an interrupted run, the flag stays false
    until a rerun finishes.
    """
    spark = df.sparkSession
    file_of = partial(_format_workbook_path, name, group)
    if path_exists(spark, folder):
        df = materialize(df)
        planned_files = (
            df.select(*group)
            .distinct()
            .mapInArrow(partial(_generate_file_names, file_of=file_of), "file string")
        )
        existing_files = list_files_recursive(spark, folder).where(
            "endswith(lower(file), '.xlsx')"
        )
        stale_files = materialize(
            existing_files.join(planned_files, "file", "left_anti")
        )
        if not stale_files.isEmpty():
            raise StaleWorkbooksError(folder, stale_files)
    write_json(spark, f"{folder}/status.json", {"complete": False})
    manifest = publish(
        _write(
            repartition_for_write(df, *group), folder, file_of, group, order, headers
        ),
        f"{folder}/manifest",
    )
    write_json(spark, f"{folder}/status.json", {"complete": True})
    return manifest


def save_workbook(
    df: DataFrame, path: str, order: str, headers: Mapping[str, str] = BATCH_HEADERS
) -> int:
    """Write ``df`` to a single workbook at ``path`` and return the row count. Writes nothing if ``df`` is empty."""
    folder, name = posixpath.split(qualify_path(df.sparkSession, path))
    partitioned_df = df.withColumn("file", lit(name)).repartition("file")
    return sum(
        entry.n_rows
        for entry in _write(
            partitioned_df, folder, itemgetter(0), ["file"], order, headers
        ).collect()
    )


def safe_file_name(value: object) -> str:
    """Sanitize and truncate a value for use in a file name, preventing path traversal and overlong names."""
    return (
        re.sub(r"[/\\:\x00-\x1f]", "_", str(value))
        .encode()[:_MAX_NAME_BYTES]
        .decode(errors="ignore")
    )


def _format_workbook_path(name: str, group: Sequence[str], key: list) -> str:
    digest = hashlib.sha256(json.dumps(key).encode()).hexdigest()[:24]
    return name.format(digest=digest, **dict(zip(group, map(safe_file_name, key))))


def _generate_file_names(
    batches: Iterator[pa.RecordBatch], file_of: Callable[[list], str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_names = [file_of(list(key.values())) for key in batch.to_pylist()]
        yield pa.record_batch({"file": pa.array(file_names, pa.string())})


def _write(
    partitioned_df: DataFrame,
    folder: str,
    file_of: Callable[[list], str],
    group: Sequence[str],
    order: str,
    headers: Mapping[str, str],
) -> DataFrame:
    """Return a lazy manifest that writes the workbooks when evaluated. Each task streams out its sorted partition."""
    folder_uri = qualify_path(partitioned_df.sparkSession, folder)
    stats_fields = [
        StructField(name, LongType())
        for name in ("n_rows", f"first_{order}", f"last_{order}")
    ]
    schema = StructType(
        [
            *(partitioned_df.schema[name] for name in group),
            *stats_fields,
            StructField("path", StringType()),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(folder_uri)
        header_xml = build_row_xml(
            pa.array([1]), [pa.array([text]) for text in headers.values()]
        )
        manifest = []
        for workbook, chunks in groupby(
            _iter_xml_chunks(batches, group), itemgetter(0)
        ):
            file_name = file_of(workbook.key)
            with new_file(fs, f"{root}/{file_name}") as stream:
                stream.write(
                    build_workbook(chain([header_xml], map(itemgetter(1), chunks)))
                )
            manifest.append(
                (
                    *workbook.key,
                    workbook.n_rows,
                    workbook.first,
                    workbook.last,
                    f"{folder}/{file_name}",
                )
            )
        if manifest:
            yield pa.record_batch(list(zip(*manifest)), arrow_schema)

    cells = struct(*(col(name).cast("string") for name in headers))
    projected_df = partitioned_df.select(
        *group, col(order).alias("_order"), cells.alias("_cells")
    )
    return projected_df.sortWithinPartitions(*group, "_order").mapInArrow(
        write_partition, schema
    )


@dataclass(eq=False)
class _WorkbookState:
    """The group key, first and last sort values, and running row count of a workbook being written."""

    key: list
    first: int | None
    last: int | None = None
    n_rows: int = 0


def _iter_xml_chunks(
    batches: Iterator[pa.RecordBatch], group: Sequence[str]
) -> Iterator[tuple[_WorkbookState, pa.Array]]:
    """Yield ``(workbook, row XML)`` for each group in each Arrow batch. A whole batch is converted at once."""
    workbook = None
    for batch in batches:
        key_changed = np.logical_or.reduce(
            [
                np.array(pc.not_equal(batch[name][1:], batch[name][:-1]))
                for name in group
            ]
        )
        chunks, row_numbers = [], []
        for start, end in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        ):
            key = [batch[name][start].as_py() for name in group]
            if workbook is None or workbook.key != key:
                workbook = _WorkbookState(key, batch["_order"][start].as_py())
            row_numbers.append(
                np.arange(end - start) + workbook.n_rows + _FIRST_DATA_ROW
            )
            workbook.last = batch["_order"][end - 1].as_py()
            if workbook.last is None:
                end = start
            workbook.n_rows += end - start
            chunks.append((workbook, start, end))
        xml = build_row_xml(
            pa.array(np.concatenate(row_numbers)), batch["_cells"].flatten()
        )
        yield from (
            (chunk_workbook, xml[start:end]) for chunk_workbook, start, end in chunks
        )
