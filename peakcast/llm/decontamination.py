"""SimHash-based detection of benchmark contamination in documents, using only built-in Spark functions.

Features are word shingles. A shingle shared by ``n`` items has weight ``1 / n``, which down-weights boilerplate, and an
out-of-vocabulary shingle has weight 1. A *window* is a span of document words with the same length as some item,
starting at a shingle that occurs in an item of that size. Its 64-bit fingerprint is computed only from shingles in the
benchmark vocabulary, since no other shingle can make it more similar to an item.

Fingerprints are split into blocks. By the pigeonhole principle, two fingerprints within the Hamming radius differ by at
most ``radius // blocks`` bits in some block, and items are indexed under all such block variants (Manku et al. 2007;
Norouzi et al. 2012). Every item within the radius of a window is therefore a candidate.

A fingerprint only approximates similarity, so a similar window can fall outside any radius. It must still contain one
of the item's rarest shingles, so prefix filtering (Chaudhuri et al. 2006) finds the pairs outside the radius. All
candidates are verified with the exact weighted Jaccard similarity of their full shingle multisets.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    expr,
    get,
    least,
    lit,
    lower,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from peakcast.llm.frames import (
    Save,
    broadcast_if_small,
    document_key,
    join_on_document_key,
    scratch_tables,
    explode_word_ngrams,
)
from peakcast.operators.joins import join_per_key
from peakcast.scratch import checkpoint_to_storage

_BITS = 64
_WORD = r"[\p{L}\p{M}\p{N}]+"
# Weights are fixed-point integers with this scale, so their sums are exact in any order.
_WEIGHT_SCALE = 1 << 20


@dataclass(frozen=True)
class SimHashSettings:
    """Contamination match criteria and Hamming index parameters.

    Matching three quarters of an item meets the default similarity threshold. ``radius`` and ``blocks`` only control
    whether a leak is found by fingerprint lookup or by prefix filtering. They never change the result.
    """

    shingle_words: int = 3
    min_similarity: float = 0.6
    radius: int = 14
    blocks: int = 5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"a shingle needs a word, and min_similarity must lie in (0, 1]: {self}"
            )
        if self.radius < 0 or not 2 <= self.blocks <= _BITS:
            raise ValueError(
                f"the radius must not be negative, and there must be 2 to {_BITS} blocks: {self}"
            )


def scan_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the ``leaks`` from ``benchmark`` (``item_id``, ``text``) per input row.

    ``leaks`` has one entry per matched item, for its most similar window: ``item_id``, ``similarity``, the Hamming
    ``distance`` between fingerprints, and the window's zero-based ``first_word``. Words are lowercased runs of letters
    and digits. Texts and items that are null or shorter than a shingle never match. Duplicate items count once. Each
    row is evaluated on its own text, even if its id is null or duplicated.
    """
    joined = join_per_key(
        docs.select(document_key().alias("key")),
        _find_leaks(docs, benchmark, settings),
        ["key"],
        "left",
    )
    contaminated = col("leaks").isNotNull().alias("contaminated")
    return joined.select(
        "key.doc_id", contaminated, coalesce("leaks", array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Drop the rows that ``scan_contamination`` would flag, preserving all columns."""
    return join_on_document_key(
        docs, _find_leaks(docs, benchmark, settings).select("key"), "left_anti"
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: SimHashSettings
) -> DataFrame:
    with scratch_tables(docs.sparkSession, "decontamination") as save:
        vocabulary, items = _build_benchmark_tables(benchmark, settings, save)
        windows = save(_build_shingle_windows(docs, vocabulary, settings))
        index = save(
            build_hamming_index(items.select("item", "size", "fingerprint"), settings)
        )
        hamming_matches = find_hamming_matches(
            windows, broadcast_if_small(index), settings
        )
        prefix_matches = _find_matches_beyond_radius(
            windows,
            broadcast_if_small(save(_rarest_shingles(items, settings))),
            settings,
        )
        candidates = hamming_matches.select(prefix_matches.columns).union(
            prefix_matches
        )
        pairs = candidates.join(
            items.select("item", col("bag").alias("item_bag")), "item"
        )
        verified = pairs.withColumn("similarity", _weighted_jaccard()).filter(
            col("similarity") >= settings.min_similarity
        )
        leak = struct(
            "item.item_id",
            "similarity",
            "distance",
            col("position").alias("first_word"),
        )
        most_similar_first = struct(-col("similarity"), "position")
        best_matches = verified.groupBy("key", "item").agg(
            min_by(leak, most_similar_first).alias("leak")
        )
        return checkpoint_to_storage(
            best_matches.groupBy("key").agg(
                sort_array(collect_list("leak")).alias("leaks")
            )
        )


def _words() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD), 0).alias(
        "words"
    )


def _build_benchmark_tables(
    benchmark: DataFrame, settings: SimHashSettings, save: Save
) -> tuple[DataFrame, DataFrame]:
    """Build the vocabulary (weight and item sizes per shingle) and the item table (shingle bag and fingerprint)."""
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    items = benchmark.select(item_key.alias("item"), _words()).distinct()
    sized = items.withColumns(
        {
            "size": size("words") - (settings.shingle_words - 1),
            "wording": xxhash64("words"),
        }
    )
    ngrams = explode_word_ngrams(sized, settings.shingle_words)
    weight = ceil(_WEIGHT_SCALE / count_distinct("wording"))
    vocabulary = save(
        ngrams.groupBy("gram_hash").agg(
            weight.alias("weight"), collect_set("size").alias("sizes")
        )
    )
    return vocabulary, save(
        _aggregate_shingle_bags(ngrams.join(vocabulary, "gram_hash"), "item", "size")
    )


def _build_shingle_windows(
    docs: DataFrame, vocabulary: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Aggregate the in-vocabulary shingles of each ``size``-shingle window, pruning windows with too few to match."""
    ngrams = explode_word_ngrams(
        docs.select(document_key().alias("key"), _words()), settings.shingle_words
    ).drop("gram")
    in_vocab = ngrams.join(broadcast_if_small(vocabulary), "gram_hash").distinct()
    max_size = vocabulary.agg(F.max(array_max("sizes"))).first()[0] or 1
    lookahead = (
        Window.partitionBy("key").orderBy("position").rangeBetween(0, max_size - 1)
    )
    collected = in_vocab.withColumn(
        "ahead", collect_list(struct("position", "gram_hash", "weight")).over(lookahead)
    )
    sized = collected.select("key", "position", "ahead", explode("sizes").alias("size"))
    window_shingles = F.filter(
        "ahead", lambda shingle: shingle["position"] < col("position") + col("size")
    )
    windows = sized.select("key", "position", "size", window_shingles.alias("shingles"))
    candidates = windows.filter(
        size("shingles") / col("size") >= settings.min_similarity
    )
    shingles = candidates.withColumn("shingle", explode_outer("shingles"))
    window_keys = ("key", "position", "size")
    return _aggregate_shingle_bags(
        shingles.select(*window_keys, "shingle.gram_hash", "shingle.weight"),
        *window_keys,
    )


def _aggregate_shingle_bags(shingles: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's ``fingerprint``, ``known`` shingle count and ``bag`` (map of shingle to total weight).

    Each fingerprint bit is the sign of a weighted sum of signed 16-bit hashes, which act as the coordinates of a random
    hyperplane (Charikar 2002). Using only +1 and -1 would often produce ties for texts with few distinct shingles.
    """
    projection_sql = "sum(shiftright(xxhash64(gram_hash, {}), 48) * weight)"
    bit_exprs = (
        f"shiftleft(bigint({projection_sql.format(bit)} > 0), {bit})"
        for bit in range(_BITS)
    )
    weights = shingles.groupBy(*keys, "gram_hash").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("repeats")
    )
    return weights.groupBy(*keys).agg(
        expr(" | ".join(bit_exprs)).alias("fingerprint"),
        F.sum("repeats").alias("known"),
        map_from_entries(collect_list(struct("gram_hash", "weight"))).alias("bag"),
    )


def _block_bits(settings: SimHashSettings) -> list[range]:
    return [range(block, _BITS, settings.blocks) for block in range(settings.blocks)]


def _bitmask(bits: range | tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _fingerprint_blocks(settings: SimHashSettings) -> Column:
    return array(
        *(
            col("fingerprint").bitwiseAND(_bitmask(bits))
            for bits in _block_bits(settings)
        )
    )


def build_hamming_index(items: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Explode items with a ``size`` and ``fingerprint`` into one row per allowed bit-flip variant of each block."""
    flip_counts = range(settings.radius // settings.blocks + 1)

    def build_flip_masks(bits: range) -> Column:
        masks = (
            _bitmask(flipped)
            for count in flip_counts
            for flipped in combinations(bits, count)
        )
        return expr(f"array({', '.join(f'{mask}L' for mask in masks)})")

    blocks = items.select(
        "*", posexplode(_fingerprint_blocks(settings)).alias("block", "bits")
    )
    flips = blocks.withColumn(
        "flip",
        explode(get(array(*map(build_flip_masks, _block_bits(settings))), "block")),
    )
    variants = flips.withColumn("bits", col("bits").bitwiseXOR(col("flip"))).drop(
        "flip"
    )
    return variants.withColumnRenamed("fingerprint", "indexed_fingerprint")


def find_hamming_matches(
    windows: DataFrame, index: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Join each window once to every indexed row of equal ``size`` within the Hamming radius, adding ``distance``."""
    probes = windows.select(
        "*", posexplode(_fingerprint_blocks(settings)).alias("block", "bits")
    )
    diff = col("fingerprint").bitwiseXOR(col("indexed_fingerprint"))
    max_flips = settings.radius // settings.blocks
    block_hits = array(
        *(
            bit_count(diff.bitwiseAND(_bitmask(bits))) <= max_flips
            for bits in _block_bits(settings)
        )
    )
    is_first_hit = array_position(block_hits, True) == col("block") + 1
    matched = probes.join(index, ["size", "block", "bits"]).withColumn(
        "distance", bit_count(diff)
    )
    return matched.filter(is_first_hit & (col("distance") <= settings.radius))


def _rarest_shingles(items: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Select each item's prefix: enough top-weighted shingles that the rest can't reach ``min_similarity``."""
    shingles = items.select(
        "item", "size", "fingerprint", explode("bag").alias("gram_hash", "weight")
    )
    per_item = Window.partitionBy("item", "size")
    cumulative = per_item.orderBy("weight", "gram_hash").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shares = shingles.withColumn(
        "share", F.sum("weight").over(cumulative) / F.sum("weight").over(per_item)
    )
    prefixes = shares.filter(col("share") >= settings.min_similarity)
    return prefixes.select(
        "item", "size", "gram_hash", col("fingerprint").alias("indexed_fingerprint")
    )


def _find_matches_beyond_radius(
    windows: DataFrame, prefix_index: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Join each window once to every item of equal ``size`` outside the radius whose prefix shingles it overlaps."""
    window_keys = ["key", "position", "size"]
    probes = windows.select(
        *window_keys, "fingerprint", explode(map_keys("bag")).alias("gram_hash")
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("indexed_fingerprint")))
    matched = probes.join(prefix_index, ["size", "gram_hash"]).select(
        *window_keys, "item", distance.alias("distance")
    )
    return join_per_key(
        matched.filter(col("distance") > settings.radius).distinct(),
        windows,
        window_keys,
    )


def _weighted_jaccard() -> Column:
    def sum_weights(bag: Column) -> Column:
        return aggregate(
            map_values(bag), lit(0).cast("bigint"), lambda acc, weight: acc + weight
        )

    intersection = sum_weights(
        map_zip_with("bag", "item_bag", lambda _, x, y: least(*map(zeroifnull, (x, y))))
    )
    oov_weight = (col("size") - col("known")) * _WEIGHT_SCALE
    return intersection / (
        oov_weight
        + sum_weights(col("bag"))
        + sum_weights(col("item_bag"))
        - intersection
    )
