"""Licence detection by the Dice coefficient of word bigrams, using only built-in Spark functions.

A licence may be a whole file or one sentence of a long page, so templates are compared with the
full text and with each paragraph, line and sentence. Matching is row-local and needs no shuffle.
Two filters prune most comparisons without false negatives. For a threshold ``t``:

- Size filter: sets of sizes ``a <= b`` can match only if ``2a >= t(a + b)``, which prunes templates.
- Anchor filter: a match contains at least ``t / (2 - t)`` of the template's bigrams, and therefore
  one of its *anchors*: long words chosen so that the bigrams without them are too few to match.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel.functions.columns import let
from linkreel.llm.frames import select_id_and_text
from linkreel.llm.license_templates import LicenseTemplate, build_common_templates

_MATCHES_SCHEMA = (
    "array<struct<dice: double, license: string, family: string, passage: string>>"
)
# Paragraph, line and sentence delimiters.
_PASSAGE_SPLIT_PATTERNS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"(?<=[.!?])\s+|\n")
# Matches a copyright statement to the end of its sentence or line. These vary between copies.
_COPYRIGHT_PATTERN = r"(?:copyright(?: \(c\)| ©)?|©) ?\d{4}[^.\n]*"
# Tolerance for floating-point rounding in the pruning bounds.
_EPSILON = 1e-9


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id`` and the detected ``licenses`` for each input row, best match first.

    Each match has a ``license``, its ``family``, the highest ``dice`` score and the corresponding
    ``passage``. A passage matches the licence of its most similar template if the score meets the
    threshold and no other licence ties with it. Matching ignores case, punctuation, line wrapping,
    copyright statements and the "licence"/"license" spelling.

    Null or empty text has no matches, and long text is not truncated. Rows with null or duplicate
    ids are scanned independently. Other columns are ignored, and empty input produces empty output.
    """
    templates = build_common_templates() if templates is None else templates
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "there must be a template, and a threshold above 0 and at most 1"
        )
    bigram_sets = _collect_template_bigrams(documents.sparkSession, templates)
    anchors = _string_array_literal(
        set().union(
            *(select_anchor_words(bigrams, threshold) for bigrams in bigram_sets)
        )
    )
    catalog = F.array(
        *(
            F.struct(
                F.lit(template.license),
                F.lit(template.family),
                _string_array_literal(bigrams),
            )
            for template, bigrams in zip(templates, bigram_sets)
        )
    ).cast("array<struct<license: string, family: string, bigrams: array<string>>>")

    def match_passage(passage: Column) -> Column:
        def match_words(words: Column) -> Column:
            scored = let(
                _extract_bigrams(words),
                lambda bigrams: _score_passage(passage, bigrams, catalog, threshold),
            )
            return F.when(
                F.arrays_overlap(words, anchors), let(scored, _select_unambiguous_match)
            )

        return let(normalized_words(passage), match_words)

    text = F.col("text")
    passages = F.array_distinct(
        F.concat(
            F.array(text), *(F.split(text, sep) for sep in _PASSAGE_SPLIT_PATTERNS)
        )
    )
    matches = F.sort_array(
        F.array_compact(F.transform(passages, match_passage)), asc=False
    )
    has_anchor = F.arrays_overlap(normalized_words(text), anchors)
    licenses = F.when(has_anchor, _deduplicate_by_license(matches)).otherwise(
        F.array().cast(_MATCHES_SCHEMA)
    )
    return select_id_and_text(documents).select("doc_id", licenses.alias("licenses"))


def normalized_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, excluding copyright statements."""
    stripped = F.regexp_replace(F.lower(text), _COPYRIGHT_PATTERN, " ")
    normalized = F.replace(stripped, F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def select_anchor_words(bigrams: Sequence[str], threshold: float) -> set[str]:
    """Select template words such that every matching passage contains at least one of them."""
    min_overlap = len(bigrams) * threshold / (2 - threshold) - _EPSILON
    uncovered, anchors = [bigram.split(" ") for bigram in bigrams], set()
    while uncovered and len(uncovered) >= min_overlap:
        longest = max(
            (word for pair in uncovered for word in pair), key=lambda w: (len(w), w)
        )
        anchors.add(longest)
        uncovered = [pair for pair in uncovered if longest not in pair]
    return anchors


def _extract_bigrams(words: Column) -> Column:
    n_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    left_words = F.slice(words, 1, n_bigrams)
    right_words = F.slice(words, 2, n_bigrams)
    return F.array_distinct(
        F.zip_with(left_words, right_words, lambda a, b: F.concat_ws(" ", a, b))
    )


def _collect_template_bigrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[list[str]]:
    """Extract template bigrams in Spark, so templates and documents are normalized identically."""
    texts = F.lit([template.text for template in templates])
    bigrams_col = F.transform(
        texts, lambda text: let(normalized_words(text), _extract_bigrams)
    )
    bigram_sets = spark.sql("SELECT 1").select(bigrams_col).first()[0]
    if not all(bigram_sets):
        raise ValueError("a template needs at least two words")
    return bigram_sets


def _string_array_literal(strings: Iterable[str]) -> Column:
    return F.split(F.lit(",".join(sorted(strings))), ",")


def _score_passage(
    passage: Column, bigrams: Column, catalog: Column, threshold: float
) -> Column:
    """Return the passage's template matches that meet the threshold, by descending Dice score."""

    def dice(template: Column, overlap: Column) -> Column:
        return 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))

    def within_size_bounds(template: Column) -> Column:
        return (
            dice(template, F.least(F.size(bigrams), F.size(template["bigrams"])))
            >= threshold
        )

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
        return F.struct(
            dice(template, overlap), template["license"], template["family"], passage
        )

    scored = F.transform(F.filter(catalog, within_size_bounds), score_template).cast(
        _MATCHES_SCHEMA
    )
    return F.sort_array(
        F.filter(scored, lambda match: match["dice"] >= threshold), asc=False
    )


def _select_unambiguous_match(scored: Column) -> Column:
    best = F.get(scored, 0)

    def is_conflicting_tie(other: Column) -> Column:
        return (other["dice"] == best["dice"]) & (other["license"] != best["license"])

    return F.when(~F.exists(scored, is_conflicting_tie), best)


def _deduplicate_by_license(matches: Column) -> Column:
    def append_if_new(acc: Column, match: Column) -> Column:
        is_new = ~F.array_contains(acc["license"], match["license"])
        return F.when(is_new, F.array_append(acc, match)).otherwise(acc)

    return F.aggregate(matches, F.array().cast(_MATCHES_SCHEMA), append_if_new)
