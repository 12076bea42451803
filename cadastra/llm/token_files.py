"""Token ids of a corpus in flat binary files that training code maps into memory.

Each partition of the corpus, in ascending document order, becomes three files:

- `<name>.ids`: all token ids in a row, unsigned 16- or 32-bit little-endian;
- `<name>.at`: 64-bit offsets, where each document begins, and the end;
- `<name>.docs`: the documents' 64-bit ids; the smallest number, -2^63, stands for null.

The table of files has each file's first document and token among all files.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.shared_files import attempt_name, create, local_path
from cadastra.llm.tasks import ROWS_AT_ONCE, map_batches
from cadastra.llm.text import partitions_for, stored
from cadastra.llm.tokens import encoded_batches
from cadastra.session import job_dir

#: Stands for a null id in the files.
NO_ID = -(1 << 63)


def id_type(tokenizer_path: str, end_id: int) -> str:
    """The smallest of the two id types that holds every id of the vocabulary."""
    with open(tokenizer_path, encoding="utf-8") as f:
        stated = json.load(f)
    ids = [*stated["model"]["vocab"].values(), *(x["id"] for x in stated.get("added_tokens", [])), end_id]
    return "<u2" if max(ids) < 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Encode every document, append `end_id`, and write the files to `folder` (by default
    a new one in the cluster's shared folder).

    Returns the table of files: folder, name, kind (the id type), documents, tokens,
    first_document and first_token.  Documents of one id stand in the order of their
    texts.  A null text counts as empty, and null ids come first.  No rows, no files."""
    spark = docs.sparkSession
    folder = folder or job_dir(spark, "token_files")
    kind = id_type(tokenizer_path, end_id)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.repartitionByRange(partitions_for(rows), "doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, at, documents = attempt_name("tokens"), 0, 0
        batches = encoded_batches((b for b in batches if b.num_rows), tokenizer_path, end_id)
        if (batch := next(batches, None)) is None:
            return
        with create(folder, f"{name}.ids") as ids, create(folder, f"{name}.at") as ends, create(folder, f"{name}.docs") as keys:
            ends.write(np.array([0], "<i8").tobytes())
            while batch is not None:
                found = batch.column(1).to_pylist()
                until = at + np.cumsum([len(x) // 4 for x in found])
                ids.write(np.frombuffer(b"".join(found), "<u4").astype(kind).tobytes())
                ends.write(until.astype("<i8").tobytes())
                keys.write(batch.column(0).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                at, documents = int(until[-1]), documents + batch.num_rows
                batch = next(batches, None)
        yield pa.RecordBatch.from_pylist([{"name": name, "documents": documents, "tokens": at}], schema=pa.schema(
            [("name", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    files = stored(map_batches(rows, write, "name string, documents bigint, tokens bigint"), "token_file_names")
    before = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return files.select(
        F.lit(folder).alias("folder"), "name", F.lit(kind).alias("kind"), "documents", "tokens",
        F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("first_document"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Map the files into memory and return their documents: doc_id, start (tokens of all
    documents before it), n_tokens and ids (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            with local_path(file["folder"], f"{file['name']}.ids") as ids, \
                    local_path(file["folder"], f"{file['name']}.at") as at, \
                    local_path(file["folder"], f"{file['name']}.docs") as keys:
                tokens, at, keys = np.memmap(ids, file["kind"], "r"), np.memmap(at, "<i8", "r"), np.memmap(keys, "<i8", "r")
                for i in range(0, len(keys), ROWS_AT_ONCE):
                    ends = at[i:i + ROWS_AT_ONCE + 1]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[i:i + ROWS_AT_ONCE], mask=np.asarray(keys[i:i + ROWS_AT_ONCE] == NO_ID)), pa.array(ends[:-1] + file["first_token"]), pa.array(np.diff(ends)),
                        pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])

    spread = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name")
    return map_batches(spread, read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
