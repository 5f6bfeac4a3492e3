"""Turn raw documents into a training mix.

Each stage takes (spark, docs, root), where docs are the documents that the stage
before kept and root is the folder of the raw tables, and returns documents with
the same columns.  The last one repeats documents as often as the mix takes them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.contamination import contamination
from podium.llm.mixture import mixture
from podium.llm.near_duplicates import near_duplicates
from podium.llm.quality import fit_grades, grade_documents, label_grades
from podium.llm.secrets import find_secrets, masked
from podium.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic or of low quality than good."""
    model = fit_grades(docs, label_grades(spark.read.parquet(f"{root}/labels.parquet")), 3)
    # other columns step aside, as theirs may be the names that the grades take
    names = [name if name == "text" else f"column {i}" for i, name in enumerate(docs.columns)]
    graded = grade_documents(docs.toDF(*names), model)
    return graded.where("coalesce(top_chance, 1) >= 0.5").select(*(f"`{name}`" for name in names)).toDF(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, those without doc_id too."""
    # equal rows share this key, and hold the same passages
    key = F.xxhash64(docs["doc_id"], docs["text"])
    found = contamination(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    found = found.where("size(hits) > 0").select("doc_id")
    return docs.join(found, key == found["doc_id"], "left_anti")


def masked_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mask in place of every credential; n_chars, if there, follows the text."""
    found = find_secrets(docs.select(F.struct("*").alias("document"), "text"))
    found = found.select("document", masked(F.col("text"), F.col("spans")).alias("text"))
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(columns.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources give their shares of all words."""
    taken = mixture(docs).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("secret scan", masked_documents),
    ("source mixture", mixed_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
