"""Find each text's best fuzzy match among many choices, exactly, without scoring all pairs.

The search is a filter-and-verify similarity join. Each text is first scored against one or two
initial candidates, giving a lower bound that a more preferred choice must reach and any other must
exceed. The scorer determines how many n-grams a choice of a given length must share to do so, and
such a choice must contain some of the text's rarest n-grams (prefix filtering; Chaudhuri, Ganti
and Kaushik 2006). The join uses unigrams, bigrams or trigrams, whichever have the shortest posting
lists; a higher bound makes longer n-grams safe. A text whose initial match cannot be beaten skips
the join. A poor initial match costs time but never changes the result.
"""

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.similarity import prepare_text
from starsieve.operators.columns import with_column_once, union_all
from starsieve.operators.duplicates import first_per_key
from starsieve.operators.joins import join_lookup
from starsieve.operators.ordering import add_row_numbers
from starsieve.operators.scorers import Lengths, Scorer
from starsieve.session import run_concurrently
from starsieve.sources.inputs import estimate_plan_bytes
from starsieve.sources.scratch import materialize
from starsieve.sources.stores import TableStore

_NGRAM_PATTERNS = {1: "(?s)(?<=.)(.)(?=.)", 2: "(?s)(?=(..)).", 3: "(?s)(?=(.[^ ].))."}
# Number of rarest trigrams used to select the initial candidate.
_INITIAL_PROBE_NGRAMS = 5
# Each n-gram probed beyond the minimum prefix lets the search require one more hit.
_EXTRA_NGRAMS = 1
# Keeps rounded scores and floating-point error from tightening a bound.
_SCORE_TOLERANCE = 1e-5
# Smaller than the gap between any two distinct scores, but larger than floating-point error.
_MIN_SCORE_MARGIN = 1e-10
_TEXT_BYTES_PER_TASK = 4 * 1024 * 1024
_OCCURRENCE_LEVELS = ("once", "twice", "thrice")


@cache
def _hash_ngrams(size: int) -> Column:
    """Hash the n-grams of ``form`` (see ``scorers``) with ``group`` to keep groups separate."""
    padded = F.concat(F.lit(" "), "form", F.lit(" "))
    ngrams = F.regexp_extract_all(padded, F.lit(_NGRAM_PATTERNS[size]))
    return F.transform(ngrams, lambda ngram: F.xxhash64("group", ngram))


@cache
def _letters() -> Column:
    """Build bitmaps of the character classes that occur at least 1, 2 and 3 times in ``form``."""

    def add_char(acc: Column, char: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(char) % 37)
        masks = bit, acc["once"].bitwiseAND(bit), acc["twice"].bitwiseAND(bit)
        updated = (
            acc[name].bitwiseOR(mask).alias(name)
            for name, mask in zip(_OCCURRENCE_LEVELS, masks)
        )
        return F.struct(*updated)

    initial = F.struct(
        *(F.lit(0).cast("long").alias(name) for name in _OCCURRENCE_LEVELS)
    )
    return F.aggregate(
        F.regexp_extract_all("form", F.lit("(?s)."), 0), initial, add_char
    )


def _min_unmatched_chars(side: str, other: str) -> Column:
    """Return a lower bound on the number of characters in ``side`` with no match in ``other``."""
    return sum(
        F.expr(f"bit_count({side}.{name} & ~{other}.{name})")
        for name in _OCCURRENCE_LEVELS
    )


class FuzzySearch:
    """Stages of a similarity join. Join keys are integer IDs; choice IDs follow preference."""

    def __init__(
        self,
        texts: DataFrame,
        choices: DataFrame,
        scorer: Scorer,
        within: Sequence[str] = (),
    ):
        self.scorer, spark = scorer, texts.sparkSession
        self.score = scorer.score(F.col("prepared"), F.col("offer")).alias("score")
        texts = self._described(texts, "text", within)
        choices = self._described(choices, "choice", within)
        self.choices = add_row_numbers(choices, "choice_id", ["preference"])
        # Power-of-two ID buckets identify posting lists that rank entirely after the initial match.
        bucket_start = F.expr("shiftleft(1L, length(bin(choice_id)) - 1)").alias(
            "first_id"
        )
        shape = F.struct("length", "core", bucket_start).alias("shape")
        all_ngrams = F.array_distinct(F.concat(*map(_hash_ngrams, _NGRAM_PATTERNS)))
        posting_cols = "choice_id", shape, F.col("letters").alias("offered")
        index = self.choices.select(*posting_cols, F.explode(all_ngrams).alias("gram"))
        shapes = self.choices.groupBy("group").agg(F.collect_set(shape).alias("shapes"))
        texts_with_ids = texts.withColumn("text_id", F.monotonically_increasing_id())
        jobs = (partial(materialize, df) for df in (index, shapes, texts_with_ids))
        self.index, self.shapes, self.texts = run_concurrently(spark, jobs)

        # Texts have a high join fan-out. Small partitions keyed by text_id avoid shuffling the
        # resulting pairs, as long as the index can be broadcast.
        profiles = materialize(self._profiles())
        parallelism = spark.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, estimate_plan_bytes(profiles) // _TEXT_BYTES_PER_TASK
        )
        self.profiles = profiles.repartition(num_partitions, "text_id")

    def _described(
        self, rows: DataFrame, side: str, within: Sequence[str]
    ) -> DataFrame:
        rows = rows.dropna(subset=[side, *within]).withColumn(
            "form", self.scorer.form(F.col(side))
        )
        return rows.withColumns(
            {
                "group": F.xxhash64(F.lit(0), *within),
                "length": F.length("form"),
                "core": F.length(self.scorer.core(F.col("form"))),
                "letters": _letters(),
                "prepared": prepare_text(F.col("form")),
            }
        )

    def _profiles(self) -> DataFrame:
        """Return each text with its n-grams found in the index, per size and rarest first."""
        doc_freqs = self.index.groupBy("gram").agg(F.count("*").alias("holders"))
        by_size = F.posexplode(F.array(*map(_hash_ngrams, _NGRAM_PATTERNS))).alias(
            "place", "grams"
        )
        ngrams = self.texts.select("text_id", by_size).withColumn(
            "gram", F.explode("grams")
        )
        indexed_ngrams = join_lookup(ngrams.drop("grams"), doc_freqs, "gram", "inner")

        def collect_by_frequency(size: int) -> Column:
            entry = F.when(F.col("place") == size - 1, F.struct("holders", "gram"))
            return F.sort_array(F.collect_list(entry)).alias(f"grams_{size}")

        ranked = indexed_ngrams.groupBy("text_id").agg(
            *map(collect_by_frequency, _NGRAM_PATTERNS)
        )
        return self.texts.join(ranked, "text_id", "left")

    def _by_rare_grams(self) -> DataFrame:
        """Select one choice per text by shared rare trigrams, closest length, then preference."""
        trigram = F.explode(F.slice("grams_3.gram", 1, _INITIAL_PROBE_NGRAMS))
        probes = self.profiles.withColumn("gram", trigram)
        hits = join_lookup(
            probes, self.index, "gram", "inner", stored=True, fans_out=True
        )
        length_diff = F.abs(F.col("length") - F.col("shape.length")).alias("gap")
        pairs = hits.groupBy("text_id", "choice_id", length_diff).count()
        return first_per_key(pairs, ["text_id"], [-F.col("count"), "gap", "choice_id"])

    def _by_tags(self) -> DataFrame:
        """Select one choice per text by highest tag score, breaking ties by preference."""
        tags = F.transform(
            self.scorer.tags(F.col("form")), lambda tag: F.xxhash64("group", tag)
        )
        choice_tags = self.choices.withColumns(
            {"tag": F.explode(tags), "other": F.col("length")}
        )
        tag_index = choice_tags.groupBy("tag", "other").agg(
            F.min("choice_id").alias("choice_id")
        )
        pairs = join_lookup(
            self.profiles.withColumn("tag", F.explode(tags)), tag_index, "tag", "inner"
        )
        tag_score = self.scorer.tag_score(Lengths.of("length", "other"))
        pairs = pairs.select("text_id", "choice_id", tag_score.alias("earned")).dropna()
        return first_per_key(pairs, ["text_id"], [-F.col("earned"), "choice_id"])

    def guesses(self) -> DataFrame:
        """Return up to two initial candidates for each text."""
        strategies = [self._by_rare_grams]
        if self.scorer.tags(F.col("form")) is not None:
            strategies.append(self._by_tags)
        return union_all(
            strategy().select("text_id", "choice_id") for strategy in strategies
        )

    def scored(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs with their ``choice`` and ``score``."""
        choices = self.choices.selectExpr("choice_id", "choice", "prepared AS offer")
        with_text = pairs.join(self.texts.select("text_id", "prepared"), "text_id")
        joined = join_lookup(with_text, choices, "choice_id", "inner", stored=True)
        return joined.select("text_id", "choice_id", "choice", self.score)

    def hits(self, initial_matches: DataFrame, threshold: float) -> DataFrame:
        """Join each text's rarest n-grams to the choices that could beat its initial match."""
        ranks_after = F.col("shape.first_id") > F.col("guess")
        bound = F.col("score") + F.when(ranks_after, _MIN_SCORE_MARGIN).otherwise(
            -_SCORE_TOLERANCE
        )
        min_score = F.greatest(bound, F.lit(threshold - _SCORE_TOLERANCE))
        initial_scores = initial_matches.selectExpr(
            "text_id", "choice_id AS guess", "score"
        )
        texts = self.profiles.join(initial_scores, "text_id", "left")
        per_shape = join_lookup(texts, self.shapes, "group", "inner", stored=True)
        per_shape = per_shape.withColumn("shape", F.explode("shapes")).withColumn(
            "floor", min_score
        )
        form_lens, core_lens = (
            Lengths.of(name, f"shape.{name}") for name in ("length", "core")
        )
        min_overlap = {
            n: self.scorer.grams_needed(n, form_lens, core_lens, F.col("floor"))
            for n in _NGRAM_PATTERNS
        }
        min_overlap[3] -= F.regexp_count("form", F.lit(" "))
        feasible = with_column_once(per_shape, "needed_1", min_overlap[1]).dropna(
            subset=["needed_1"]
        )
        feasible = feasible.withColumns(
            {"needed_2": min_overlap[2], "needed_3": min_overlap[3]}
        )
        probes = with_column_once(
            feasible, "plan", F.least(*map(self._plan, _NGRAM_PATTERNS))
        ).select(
            *("text_id", "length", "letters", "shape", "needed_1", "plan.least_hits"),
            F.explode("plan.grams").alias("gram"),
        )
        return join_lookup(
            probes, self.index, ["gram", "shape"], "inner", stored=True, fans_out=True
        )

    @staticmethod
    def _plan(size: int) -> Column:
        """Return the probe plan and cost for an n-gram size, or null if it could miss a match."""
        ngrams = F.col(f"grams_{size}")
        min_overlap = F.col(f"needed_{size}")
        clamped_overlap = F.greatest(min_overlap, F.lit(1))
        max_misses = F.size(ngrams) - clamped_overlap
        prefix_length = F.when(
            max_misses >= 0, max_misses + 1 + _EXTRA_NGRAMS
        ).otherwise(0)
        prefix = F.slice(ngrams, 1, prefix_length.cast("int"))
        cost = F.aggregate(
            prefix["holders"], F.lit(0).cast("long"), lambda acc, n: acc + n
        )
        min_hits = F.least(clamped_overlap, F.lit(1 + _EXTRA_NGRAMS)).alias(
            "least_hits"
        )
        plan = F.struct(cost.alias("cost"), min_hits, prefix["gram"].alias("grams"))
        return plan if size == 1 else F.when(min_overlap > 0, plan)

    @staticmethod
    def contenders(hits: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the minimum character overlap and hit count."""
        max_overlap = F.least(
            F.col("length") - _min_unmatched_chars("letters", "offered"),
            F.col("shape.length") - _min_unmatched_chars("offered", "letters"),
        )
        candidates = hits.where(max_overlap >= F.col("needed_1"))
        pairs = candidates.groupBy("text_id", "choice_id", "least_hits")
        return pairs.count().where("count >= least_hits")

    @staticmethod
    def best(scored_pairs: DataFrame) -> DataFrame:
        """Return the highest-scoring pair for each text."""
        return first_per_key(scored_pairs, ["text_id"], [-F.col("score"), "choice_id"])


def best_matches(
    texts: DataFrame,
    choices: DataFrame,
    scorer: Scorer,
    threshold: float = float("-inf"),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the best ``choice`` and its ``score`` for each text, if it meets the threshold.

    ``texts`` must have distinct ``text`` values and ``choices`` distinct ``choice`` values; nulls
    never match. Ties go to the choice with the lowest ``preference``. The ``within`` columns are
    blocking keys: a text is compared only with choices that have the same values in them.
    """
    choices = choices.select(*within, "choice", "preference")
    search = FuzzySearch(texts.select(*within, "text"), choices, scorer, within)
    initial_matches = materialize(search.best(search.scored(search.guesses())))
    candidates = search.contenders(search.hits(initial_matches, threshold))
    best = search.best(initial_matches.unionByName(search.scored(candidates)))
    matches = search.texts.join(best.where(F.col("score") >= threshold), "text_id")
    return matches.select(*within, "text", "choice", "score")


def remembered_matches(
    texts: DataFrame,
    choices: DataFrame,
    scorer: Scorer,
    threshold: float,
    memory: TableStore,
) -> DataFrame:
    """Run ``best_matches`` incrementally, reusing the previous results cached in ``memory``.

    A cached text whose match is still among the choices is compared only with new choices. Each
    store is valid for a single scorer and threshold.
    """
    choices = materialize(choices.select("choice", "preference"))
    matches = []
    uncached = texts
    if memory.exists("matches"):
        previous_choices = memory.read("choices")
        removed_choices = previous_choices.subtract(choices).select("choice")
        cached = memory.read("matches").join(texts, "text", "semi")
        cached = materialize(join_lookup(cached, removed_choices, "choice", "anti"))
        added_choices = choices.subtract(previous_choices)
        matches = [
            cached.dropna(),
            best_matches(cached, added_choices, scorer, threshold),
        ]
        uncached = texts.join(cached, "text", "anti")
    matches = union_all([*matches, best_matches(uncached, choices, scorer, threshold)])
    ranked = join_lookup(materialize(matches), choices, "choice", stored=True)
    best = first_per_key(ranked, ["text"], [-F.col("score"), "preference"]).drop(
        "preference"
    )
    with memory.together():
        memory.replace("matches", texts.select("text").join(best, "text", "left"))
        memory.replace("choices", choices)
    return memory.read("matches").dropna()
