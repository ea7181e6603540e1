"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size blocks.

Each source's documents are concatenated in a seeded order, once per epoch, and split into blocks of
equal length. Each block of the mix is one apportionment seat, allocated by highest quotient.
Every `shard_blocks` consecutive seats form a shard, so each shard has integer quotas close to the
weights, as does the mix if training stops after any shard. Seeded sampling then fills the quotas.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import gcd, isqrt
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from tillhouse.llm.columns import split_words
from tillhouse.llm.rows import replicate_documents, document_key
from tillhouse.storage.scratch import materialize

# One row per source is collected and broadcast, so source columns with higher cardinality are rejected.
MAX_SOURCES = 100_000

Weights = (
    Mapping[str | None, float]
    | Callable[[list[str | None]], Mapping[str | None, float]]
)

_SOURCES_SCHEMA = pa.schema(
    {"source": pa.string(), "target": pa.float64()}
    | dict.fromkeys(
        ["source_no", "source_size", "buckets", "blocks", "stride", "shift"], pa.int64()
    )
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling `share` times the total word count, with at most `max_epochs` passes per source.

    Blocks have `block_words` words. The block size is reduced if the mix would otherwise have fewer
    than `min_blocks` blocks, so that rounding does not underrepresent small sources.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    min_blocks: int = 65_536
    shard_blocks: int = 8192
    seed: int = 0


class MixPlan:
    """A sampling plan for mixing `docs`, with sizes measured in words.

    `weights` is a mapping from source to weight, or a callable that builds one from all sources in
    code point order, nulls last. Null is a valid source, and sources without a weight are excluded.
    Null and empty texts have no words and are never sampled. Rows with the same id, source and text
    count as one document. The plan depends on the seed, but not on row order or partitioning.

    - `quotas`: the block `quota` for each `shard` and `source`.
    - `spans`: the document ranges in each `shard`, `source` and `block`, given by document `key`,
      zero-based `first_word` and `word_count`. Only an exhausted source ends in a partial block.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        config: MixConfig = MixConfig(),
        id_col: str = "doc_id",
        source_col: str = "source",
        text_col: str = "text",
    ):
        spark = docs.sparkSession
        self._docs = docs
        self._id_col = id_col
        self._key = document_key(id_col, source_col, text_col)
        doc_sizes = docs.select(
            self._key,
            F.col(source_col).cast("string"),
            F.size(split_words(F.col(text_col))).cast("long"),
        )
        doc_sizes = doc_sizes.toDF("key", "source", "size")
        doc_sizes = materialize(
            doc_sizes.groupBy("key", "source", "size").agg(
                F.count("*").alias("repeats")
            )
        )

        names, sizes, counts = _collect_source_totals(doc_sizes)
        word_caps = [config.max_epochs * size for size in sizes]
        targets = allocate_capped_shares(
            config.share * sum(sizes), _resolve_weights(names, weights), word_caps
        )
        self.block_words = max(
            1, min(config.block_words, round(sum(targets)) // config.min_blocks)
        )
        supply = [-(-cap // self.block_words) for cap in word_caps]
        block_counts = apportion_sainte_lague(
            targets, round(sum(targets) / self.block_words), supply
        )
        sources = [
            {
                "source_no": index,
                "source": name,
                "source_size": size,
                "target": target,
                "buckets": isqrt(count),
            }
            | _sample_block_permutation(num_blocks, Random(f"{config.seed} {name!r}"))
            for index, (name, size, count, target, num_blocks) in enumerate(
                zip(names, sizes, counts, targets, block_counts)
            )
        ]
        sources = F.broadcast(
            spark.createDataFrame(pa.Table.from_pylist(sources, _SOURCES_SCHEMA))
        )

        self._entries = doc_sizes.withColumnRenamed("source", "name").join(
            sources, F.expr("name <=> source")
        )
        quotas = _allocate_shard_quotas(
            spark, targets, supply, sum(block_counts), config.shard_blocks
        ).join(sources, "source_no")
        self.quotas = quotas.select("shard", "source", "quota")
        spans = _compute_block_spans(
            _with_word_offsets(self._entries, config.seed),
            self.block_words,
            config.max_epochs,
        )
        self.spans = spans.join(_select_blocks(quotas), ["source_no", "block"]).drop(
            "source_no"
        )

    def summary(self) -> DataFrame:
        """Return each document's `size`, words `taken` and `copies`, with its source's `source_size` and `target`."""
        columns = ("size", "source_size", "target", "taken", "copies", "source")
        return self._decisions().select(F.col("key.id").alias(self._id_col), *columns)

    def documents(self) -> DataFrame:
        """Return the mix as whole rows of `docs`, one copy per epoch that samples the document's middle word.

        At most one document per source is rounded: the one in which the source's last block ends.
        """
        return replicate_documents(self._docs, self._key, self._decisions())

    def _decisions(self) -> DataFrame:
        covers_midpoint = F.expr("size div 2 - first_word BETWEEN 0 AND word_count - 1")
        usage = self.spans.groupBy("key").agg(
            F.sum("word_count").alias("taken"),
            F.count_if(covers_midpoint).alias("copies"),
        )
        return self._entries.join(usage, "key", "left").fillna(0, ["taken", "copies"])


def _collect_source_totals(
    doc_sizes: DataFrame,
) -> tuple[list[str | None], list[int], list[int]]:
    """Collect the sorted source names with their word counts and document counts."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*"))
    rows = totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return tuple([row[i] for row in rows] for i in range(3))


def _resolve_weights(names: list[str | None], weights: Weights) -> list[float]:
    weights_by_source = weights(names) if callable(weights) else weights
    if any(weight < 0 for weight in weights_by_source.values()):
        raise ValueError("weights cannot be negative")
    return [weights_by_source.get(name, 0) for name in names]


def _sample_block_permutation(blocks: int, rng: Random) -> dict[str, int]:
    """Sample a permutation `seat -> (seat * stride + shift) mod blocks` whose products cannot overflow a long."""
    modulus, stride = max(blocks, 1), 0
    while gcd(stride, modulus) != 1:
        stride = rng.randint(1, min(modulus, 2**62 // modulus))
    return {"blocks": blocks, "stride": stride, "shift": rng.randrange(modulus)}


def _allocate_shard_quotas(
    spark: SparkSession,
    targets: Sequence[float],
    supply: Sequence[int],
    seats: int,
    shard_blocks: int,
) -> DataFrame:
    """Return the number of seats (`quota`) and starting index (`first_seat`) for each shard and source."""

    @F.udf(
        "array<struct<source_no: long, first_seat: long, quota: long>>", useArrow=True
    )
    def compute_quotas(shard: int) -> list[tuple[int, int, int]]:
        before, after = (
            apportion_sainte_lague(targets, min(end * shard_blocks, seats), supply)
            for end in (shard, shard + 1)
        )
        return [
            (source_no, start, stop - start)
            for source_no, (start, stop) in enumerate(zip(before, after))
            if stop > start
        ]

    shards = spark.range(-(-seats // shard_blocks)).toDF("shard")
    return shards.select("shard", F.inline(compute_quotas("shard")))


def _select_blocks(quotas: DataFrame) -> DataFrame:
    seats = quotas.withColumn(
        "seat", F.expr("explode(sequence(first_seat, first_seat + quota - 1))")
    )
    return seats.selectExpr(
        "shard", "source_no", "(seat * stride + shift) % blocks AS block"
    )


def _with_word_offsets(entries: DataFrame, seed: int) -> DataFrame:
    """Add `start`, each document's word offset within its source in the seeded order.

    To avoid skew, a source's n documents are hashed into about sqrt(n) buckets. Running sums are
    computed within each bucket and over the bucket totals, so no window partition has much more
    than sqrt(n) rows, even for the largest source.
    """
    entries = entries.filter("size > 0").withColumn(
        "draw", F.xxhash64(F.lit(seed), "key")
    )
    entries = entries.withColumn("bucket", F.pmod("draw", "buckets"))
    bucket_start = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("bucket")
    ) - F.col("size")
    buckets = entries.groupBy("source_no", "bucket").agg(F.sum("size").alias("size"))
    buckets = buckets.select("source_no", "bucket", bucket_start.alias("bucket_start"))
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("source_no", "bucket").orderBy("draw", "key")
    ) - F.col("size")
    return entries.join(buckets, ["source_no", "bucket"]).withColumn(
        "start", F.col("bucket_start") + offset_in_bucket
    )


def _compute_block_spans(
    doc_offsets: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Return the word ranges of each document that overlap the blocks allocated to its source."""
    epochs = F.expr(
        f"explode(sequence(0, least(blocks * {block_words} div source_size, {max_epochs - 1})))"
    )
    epoch_offsets = doc_offsets.withColumn("epoch", epochs).withColumn(
        "start", F.expr("start + epoch * source_size")
    )
    overlapping_blocks = F.expr(
        f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words}))"
    )
    spans = epoch_offsets.withColumn("block", overlapping_blocks).filter(
        "block < blocks"
    )
    spans = spans.withColumn(
        "first_word", F.expr(f"greatest(block * {block_words} - start, 0)")
    )
    word_count_expr = (
        f"least((block + 1) * {block_words} - start, size) - first_word AS word_count"
    )
    return spans.selectExpr(
        "source_no",
        "source",
        "block",
        "key",
        "size",
        "epoch",
        "first_word",
        word_count_expr,
    )
