"""Count the tokens of each document in flat token files without an index.

A token file is a plain sequence of token ids in which an end-of-document id
closes each document.  Files are scanned in blocks, all blocks at once.  A
document may start some blocks earlier than it ends: a running scan over one small
row for each block tells where the document that is open at its start began.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.storage import stored


def file_blocks(files: DataFrame, block_bytes: int = 1 << 23) -> DataFrame:
    """Cut files, as Spark's ``binaryFile`` source reads them (path, content), into numbered blocks.

    ``block_bytes`` must be a multiple of the bytes of a token.
    """
    last = F.ceil(F.octet_length("content") / block_bytes).cast("int") - 1
    numbered = files.where(F.octet_length("content") > 0).select("path", "content", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    tokens = F.substring("content", F.col("block") * block_bytes + 1, F.lit(block_bytes))
    return numbered.select(F.col("path").alias("file"), F.col("block").cast("long"), tokens.alias("tokens"))


def _scan(separator: int, width: int):
    def scan(batches):
        for batch in batches:
            counts, ends = [], []
            for tokens in batch.column(2):
                tokens = np.frombuffer(tokens.as_buffer() or b"", f"<u{width}")
                counts.append(len(tokens))
                ends.append(np.flatnonzero(tokens == separator))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(ends, pa.list_(pa.int64()))], ["file", "block", "n", "ends"]
            )

    return scan


def token_counts(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """Return one row for each document: file, document (its number), start and n_tokens.

    Takes file, block (a number that grows along the file) and tokens, little-endian
    ids of ``width`` bytes.  The separator isn't counted.  Two separators in a row
    enclose an empty document; tokens after the last separator are a document,
    nothing after it is none.  Null and empty blocks hold no tokens.
    """
    blocks = blocks.select("file", "block", F.coalesce("tokens", F.lit(b"")).alias("tokens"))
    scanned = stored(blocks.mapInArrow(_scan(separator, width), "file string, block long, n long, ends array<long>"))
    by_file = Window.partitionBy("file").orderBy("block")
    before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    sizes = scanned.select("file", "block", "n", F.size("ends").alias("documents"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    sizes = sizes.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    scan = sizes.select(
        "file",
        "block",
        "offset",
        F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("number"),
        F.coalesce(F.max(F.col("offset") + F.col("last") + 1).over(before), F.lit(0)).alias("open"),
        F.lead("block").over(by_file).isNull().alias("final"),
    )
    ends = F.transform("ends", lambda end: end + F.col("offset"))
    total = F.col("offset") + F.col("n")
    begun = F.coalesce(F.try_element_at("ends", F.lit(-1)) + F.col("offset") + 1, "open")
    ends = F.when(F.col("final") & (total > begun), F.concat(ends, F.array(total))).otherwise(ends)
    found = scanned.join(scan, ["file", "block"]).select("file", "number", "open", ends.alias("ends"))
    starts = F.concat(F.array("open"), F.transform("ends", lambda end: end + 1))
    found = found.select("file", "number", starts.alias("starts"), F.posexplode("ends").alias("i", "end"))
    start = F.get("starts", F.col("i"))
    return found.select("file", (F.col("number") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
