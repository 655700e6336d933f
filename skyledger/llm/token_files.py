"""Token ids as flat files for training: unsigned integers end to end, with the offset of each document.

Each partition of the corpus, in the order of the documents' ids, is a file of
ids, a file of 64-bit offsets and a file of document ids. Where a partition starts
in the whole is the sum of the sizes of those before it.
"""

from __future__ import annotations

import itertools
import os
import shutil
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.tokenizers_io import read_file, word_end
from skyledger.session import new_workspace
from skyledger.sources.tables import read_table

#: Stands for a missing document id in the file of ids.
NO_ID = np.iinfo(np.int64).min
_FILES = "file string, partition int, n_docs long, n_tokens long"


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def _mapped(uri: str, dtype: str) -> np.ndarray:
    """A file as a memory-mapped array; one in a remote store is copied to a nameless local file first."""
    system, path = _place(uri)
    if system.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with tempfile.TemporaryFile() as local:
        with system.open_input_stream(path) as stream:
            shutil.copyfileobj(stream, local)
        local.flush()
        return np.memmap(local, dtype, mode="r")


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1) -> DataFrame:
    """Writes 16-bit ids of all documents below `folder` and returns its table of files.

    `tokenizer` is the path of a lower-case BPE tokenizer file with word ends.
    Each document is followed by `end_id`; an empty or null text is that id
    alone. Documents lie in ascending order of their ids, those without one
    first. The table has for each file `file`, `partition`, `n_docs`, `n_tokens`
    and `base`, the ids in all files before it. A file carries the number of the
    attempt that wrote it, so what a lost task left is never read.
    """
    model = read_file(tokenizer)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        name = f"{folder}/ids-{task.partitionId():06d}-{task.taskAttemptId()}"
        encode, end = word_end(model), np.array([end_id], "<u2").tobytes()
        system, path = _place(name)
        system.create_dir(os.path.dirname(path), recursive=True)
        offsets, total, docs = [np.zeros(1, "<i8")], 0, 0
        with system.open_output_stream(f"{path}.ids") as ids, system.open_output_stream(f"{path}.docs") as names:
            for rows in batches:
                sizes = []
                for text in rows["text"]:
                    found = encode(text or "") + end
                    ids.write(found)
                    sizes.append(len(found) // 2)
                names.write(rows["id"].fillna(NO_ID).to_numpy("<i8").tobytes())
                offsets.append(total + np.cumsum(sizes, dtype="<i8"))
                total, docs = total + sum(sizes), docs + len(sizes)
        with system.open_output_stream(f"{path}.offsets") as file:
            file.write(np.concatenate(offsets).tobytes())
        yield pd.DataFrame({"file": [name], "partition": [task.partitionId()], "n_docs": [docs], "n_tokens": [total]})

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    order = ["id", F.xxhash64("text")]
    source = source.repartitionByRange(*order).sortWithinPartitions(*order)
    # One row for each file: their number grows with the partitions, not the documents.
    files = stored(source.mapInPandas(write, _FILES), f"{folder}/files").orderBy("partition").collect()
    bases = itertools.accumulate((f.n_tokens for f in files), initial=0)
    return spark.createDataFrame([(*f, base) for f, base in zip(files, bases)], f"{_FILES}, base long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: `id`, `start` (ids in all documents before it) and `ids`, unsigned 32-bit integers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.itertuples():
                ids, offsets, names = (_mapped(f"{file.file}.{kind}", dtype) for kind, dtype in (("ids", "<u2"), ("offsets", "<i8"), ("docs", "<i8")))
                for first in range(0, file.n_docs, 1000):
                    at = offsets[first : first + 1001]
                    own = pd.Series(names[first : first + 1000], dtype="Int64")
                    yield pd.DataFrame({
                        "id": own.mask(own == NO_ID),
                        "start": file.base + at[:-1],
                        "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(at, at[1:])],
                    })

    # A given number of partitions keeps adaptive execution from reading all files in one task.
    return files.repartition(max(1, files.count())).mapInPandas(read, "id long, start long, ids binary")


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back and tells where each document lies."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(spark, read_table(spark, sf_dir, "documents"), tokenizer, new_workspace(spark, "token-files"))
    return read_token_files(files).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
