"""What the operators of this subpackage share: tables, staging, samples, text functions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import first_n_per_group
from tessera.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that any Spark file system may hold."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once under the cluster's shared checkpoint folder and read back.

    Staging cuts the lineage with files that outlive a lost executor, fixes generated
    ids, and lets Spark plan later joins by the table's real size: a small one is
    broadcast, a large one is shuffled and its hot keys are split."""
    spark = df.sparkSession
    shared_dir(spark)  # a local session without a checkpoint folder gets one here
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    path = f"{base.rstrip('/')}/tessera-llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A staged table of narrow rows, marked for broadcast if it has at most ``rows`` rows.

    A larger one stays as it is, and Spark shuffles the join and splits its hot keys."""
    return F.broadcast(table) if table.count() <= rows else table


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id written as text, modulo ``divisor``; null ids count as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def text_function(make: Callable[[], Callable[[str], object]], return_type: str,
                  arrow_type: pa.DataType):
    """A column function applying a Python function to whole texts (null: empty text).

    ``make`` is called once per task and returns the function, so models are unpacked
    once.  Texts are taken from the Arrow batch one at a time."""

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for batch in batches:
            yield pa.array([function(text.as_py() or "") for text in batch], arrow_type)

    return apply


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A repeatable sample of at most ``per_label`` texts of each label: (text, label).

    ``labels`` holds (``doc_id``, ``label``); rows with a null in either are passed over.
    The rows with the smallest id hashes are taken, so the sample does not depend on how
    the tables are partitioned.  ``docs`` may be the table that holds the labels, too."""
    rows = labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label")).dropna()
    # Only the lowest hashes are ranked, several times as many as are drawn, however large
    # a label is; with so few rows of a label that this may fall short, all of them are.
    counts = rows.groupBy("label").count()
    place = F.xxhash64("id") / F.lit(2.0 ** 64) + 0.5
    # One row for each label is sent to the rows, which stay where they are.
    low = rows.join(F.broadcast(counts), "label").where(place * F.col("count") <= 4 * per_label + 100)
    drawn = first_n_per_group(low, "label", [F.xxhash64("id"), F.col("id")], per_label)
    wanted = drawn.select("id", "label").distinct()
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # The drawn ids are bounded by per_label; repeated document rows are cut by the limit.
    most = min(32 * per_label * counts.count(), 2 ** 31 - 1)
    return texts.join(F.broadcast(wanted), "id").select("text", "label").limit(most)


def share_of_ones(labels: DataFrame, label: str) -> float:
    """How many of the non-null labels are 1; a half where there are none."""
    share = labels.agg(F.avg((F.col(label) == 1).cast("double"))).first()[0]
    return 0.5 if share is None else share


def logistic(margin: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -50, 50)))


class Threshold:
    """Maps margins to scores in 0..1 so that ``at`` is the score of the best cut.

    The cut is the margin that judges most calibration rows rightly if a ``share`` of them
    were positive; the spread of the margins sets the slope."""

    def __init__(self, margins: np.ndarray, positive: np.ndarray, share: float = 0.5, at: float = 0.3):
        self.cut, self.scale, self.at = 0.0, 1.0, np.log(at / (1 - at))
        if len(margins) and positive.any() and not positive.all():
            values = np.unique(margins)
            cuts = np.concatenate([(values[1:] + values[:-1]) / 2, values[-1:]])
            hit = 1 - np.searchsorted(np.sort(margins[positive]), cuts) / positive.sum()
            passed = np.searchsorted(np.sort(margins[~positive]), cuts) / (~positive).sum()
            self.cut = float(cuts[np.argmax(share * hit + (1 - share) * passed)])
            self.scale = float(margins.std()) or 1.0

    def score(self, margin: np.ndarray | float) -> np.ndarray | float:
        return logistic(2 * (margin - self.cut) / self.scale + self.at)
