"""Benchmark contamination detection by size-partitioned MinHash search, using only DataFrame functions.

MinHash matches sets by Jaccard similarity, which is near zero between a short item and a long document even if one
contains the other. As in LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and each
partition converts the containment threshold into its own Jaccard bound, which determines its signature length.
For each partition, documents are scanned in overlapping windows of twice the maximum item size, so the bound holds
for any document length. Each MinHash is a single-row LSH band. Candidates are verified on their actual shingles.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.llm.rows import join_results, document_key, unnest_row, nest_row
from forgelake.operators.joins import lookup
from forgelake.scratch import materialize, materialize_result

# Maximum size, in 64-bit words, of the bitmap filter over item MinHashes. Only this bitmap is broadcast to the
# corpus scan. It stays selective up to a few million MinHashes, and results remain correct beyond that.
_BITMAP_WORDS = 1 << 19

# A shingle found in more than this many items is boilerplate and is only indexed when necessary.
_BOILERPLATE_ITEM_THRESHOLD = 8


class SizePartition(NamedTuple):
    """A partition of items with a shingle count in (`size` / 2, `size`], and its signature `length`."""

    size: int
    length: int


def signature_length(
    num_shared: int, num_unshared: int, size: int, max_miss_rate: float
) -> int:
    """Return the bottom-k signature length needed for a false negative probability of at most `max_miss_rate`.

    The window has `num_shared` of the item's hashes and lacks `num_unshared`. The signatures collide if any of the
    union's k smallest hashes is shared. These are drawn without replacement at the Jaccard bound
    `num_shared / union_size`.
    """
    union_size = 2 * size + num_unshared
    length, miss_rate = 0, 1.0
    while miss_rate > max_miss_rate:
        miss_rate *= 1 - num_shared / (union_size - length)
        length += 1
    return length


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    percent: int = 50,
    max_miss_rate: float = 1e-4,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `n_shingles`, `n_shared` and `containment` for each item found in a document.

    A document contains a `benchmark` item (`item_id`, `text`) if it has at least `percent` percent of the item's
    distinct shingles. Words are lowercased runs of letters and digits. `max_miss_rate` bounds the false negative
    probability for a passage at the threshold; verbatim copies are far less likely to be missed. Texts are never
    truncated. A text shorter than `shingle_words` forms one shingle, and such an item only matches a document with
    the same words. Text that is null or has no words matches nothing. Null ids are preserved, duplicate rows count
    once, other columns are ignored, and empty input produces empty output.
    """
    matches = _find_matches(documents, benchmark, shingle_words, percent, max_miss_rate)
    item_ids = benchmark.select("item_id", _item_hash().alias("item")).distinct()
    containment = (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    matches_with_ids = lookup(matches, item_ids, "item", how="inner")
    return matches_with_ids.select(
        F.col("key.id").alias("doc_id"),
        "item_id",
        "n_shingles",
        "n_shared",
        containment,
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    percent: int = 50,
    max_miss_rate: float = 1e-4,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving the input schema."""
    contaminated_keys = materialize(
        _find_matches(documents, benchmark, shingle_words, percent, max_miss_rate)
        .select("key")
        .distinct()
    )
    return unnest_row(
        join_results(
            nest_row(documents, key=document_key()),
            contaminated_keys,
            "key",
            "left_anti",
        )
    )


def _item_hash() -> Column:
    return F.xxhash64("text")


def _tokenize() -> Column:
    return F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}\p{M}]+"), "")


def _shingles(width: int, combine) -> Column:
    """Apply `combine` to each window of `width` consecutive `words`. Shorter texts are padded with nulls."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    shingles = F.transform(
        starts,
        lambda start: combine(
            *(F.get("words", start + offset) for offset in range(width))
        ),
    )
    return F.when(F.size("words") > 0, shingles)


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _minhash_signature(hashes: Column, length: Column | int) -> Column:
    """Return the bottom-k MinHash signature of a set: its `length` smallest hashes."""
    return F.slice(F.sort_array(hashes), 1, length)


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int,
    percent: int,
    max_miss_rate: float,
) -> DataFrame:
    if not 0 < percent <= 100 or not 0 <= max_miss_rate < 1:
        raise ValueError("percent must lie in (0, 100], and miss in [0, 1).")

    def compute_overlaps() -> DataFrame:
        items = materialize(_shingle_benchmark(benchmark, width))
        search_items = materialize(_drop_boilerplate_shingles(items, percent))
        texts = documents.select(document_key().alias("key"), "text")
        return _verified(
            texts,
            items,
            _find_candidate_pairs(
                texts,
                search_items,
                _plan_size_partitions(search_items, max_miss_rate),
                width,
            ),
            width,
        )

    overlaps = materialize_result(documents.sparkSession, compute_overlaps)
    return overlaps.filter(100 * F.col("n_shared") >= percent * F.col("n_shingles"))


def _verified(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Count shared shingles per candidate pair. Each document is shingled once, however many items it matches."""
    candidates = materialize(candidates)
    item_shingles = join_results(
        candidates, items.select("item", "shingles"), "item", weight=F.size("shingles")
    ).select(
        "key",
        "item",
        F.size("shingles").cast("long").alias("n_shingles"),
        F.explode("shingles").alias("shingle"),
    )
    candidate_docs = (
        join_results(texts, candidates.select("key"), "key", "left_semi")
        .distinct()
        .withColumn("words", _tokenize())
    )
    doc_shingles = candidate_docs.select(
        "key",
        F.explode_outer(F.array_distinct(_shingles(width, _join_words))).alias(
            "shingle"
        ),
    )
    shared_shingles = item_shingles.join(doc_shingles, ["key", "shingle"])
    return shared_shingles.groupBy("key", "item", "n_shingles").agg(
        F.count("*").alias("n_shared")
    )


def _shingle_benchmark(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct `item` with its `shingles`, their `hashes`, and its partition `size` (a power of two)."""
    tokenized = (
        benchmark.select("text")
        .distinct()
        .select(_item_hash().alias("item"), _tokenize().alias("words"))
    )
    num_shingles = F.greatest(F.size("words") - width + 1, F.lit(2))
    return tokenized.filter(F.size("words") > 0).select(
        "item",
        F.array_distinct(_shingles(width, _join_words)).alias("shingles"),
        F.array_distinct(_shingles(width, F.xxhash64)).alias("hashes"),
        F.pow(2, F.length(F.bin(num_shingles - 1))).cast("int").alias("size"),
    )


def _drop_boilerplate_shingles(items: DataFrame, percent: int) -> DataFrame:
    """Return the `hashes` to index per item. A match has at least `shared` of them and lacks at most `unshared`.

    Items often start with the same instruction, which would make any document containing it a candidate for them all.
    Boilerplate shingles are dropped, most frequent first, as long as a match must still contain a remaining shingle.
    """
    item_hashes = items.select("item", "size", F.explode("hashes").alias("hash"))
    boilerplate = materialize(
        item_hashes.groupBy("hash")
        .count()
        .filter(F.col("count") > _BOILERPLATE_ITEM_THRESHOLD)
    )
    # Break ties with a second hash so that the choice of dropped shingles is independent of MinHash order.
    hashes_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", F.hash("hash"), "hash")), asc=False
    )["hash"]
    flagged_hashes = join_results(item_hashes, boilerplate, "hash", loads=boilerplate)
    item_stats = flagged_hashes.groupBy("item", "size").agg(
        hashes_by_frequency.alias("hashes"),
        F.count("*").alias("total"),
        F.count("count").alias("stock"),
    )
    min_shared = F.ceil(F.col("total") * percent / 100)
    num_dropped = F.least("stock", min_shared - 1)
    return item_stats.select(
        "item",
        "size",
        F.filter("hashes", lambda _, index: index >= num_dropped).alias("hashes"),
        (min_shared - num_dropped).alias("shared"),
        (F.col("total") - min_shared).alias("unshared"),
    )


def _plan_size_partitions(
    search_items: DataFrame, max_miss_rate: float
) -> list[SizePartition]:
    """Return each partition size with the longest signature its items need. Collects at most `size` rows per size."""
    lengths = {}
    for size, num_shared, num_unshared in (
        search_items.groupBy("size", "shared").max("unshared").collect()
    ):
        lengths[size] = max(
            lengths.get(size, 0),
            signature_length(num_shared, num_unshared, size, max_miss_rate),
        )
    return [SizePartition(*partition) for partition in sorted(lengths.items())] or [
        SizePartition(1, 0)
    ]


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, partitions: list[SizePartition], width: int
) -> DataFrame:
    """Return the distinct `(key, item)` pairs where a document window shares a MinHash with the item."""
    lengths = F.create_map(
        *(F.lit(value) for partition in partitions for value in partition)
    )
    size, minhash = F.col("size"), F.col("minhash")
    signature = _minhash_signature(F.col("hashes"), lengths[size])
    index = materialize(
        items.select("item", size, F.explode(signature).alias("minhash"))
    )
    word_index = F.shiftright(minhash, 6).bitwiseAND(_BITMAP_WORDS - 1)
    bit_mask = F.expr("shiftleft(1L, int(minhash & 63))")
    bitmap = index.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )

    # Explode a single-element array so Spark computes the hashes once per document instead of in each later step.
    hashed = texts.withColumn("words", _tokenize()).select(
        "key", F.explode_outer(F.array(_shingles(width, F.xxhash64)))
    )
    hashed = hashed.toDF("key", "hashes").filter(F.col("hashes").isNotNull())
    starts = F.sequence(F.lit(1), F.greatest(F.size("hashes") - size, F.lit(1)), size)
    window = F.array_distinct(F.slice("hashes", "start", 2 * size))
    probes = (
        hashed.select("*", F.explode(lengths).alias("size", "length"))
        .withColumn("start", F.explode_outer(starts))
        .select(
            "key",
            size,
            F.explode_outer(_minhash_signature(window, F.col("length"))).alias(
                "minhash"
            ),
        )
    )
    hits = probes.join(
        F.broadcast(bitmap),
        (word_index == F.col("word")) & (F.col("bits").bitwiseAND(bit_mask) != 0),
        "left_semi",
    )
    band = F.xxhash64(size, minhash).alias("band")
    hits = materialize(hits.select("key", band).distinct())
    return (
        join_results(hits, index.select(band, "item"), "band", "inner")
        .select("key", "item")
        .distinct()
    )
