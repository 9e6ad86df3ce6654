"""License detection using a hash join on digests of canonicalized text, built on native Spark functions.

Canonicalization loosely follows the SPDX matching guidelines. It ignores case, whitespace, punctuation, comment
markers, list numbering, copyright lines, owner names within clauses and equivalent spellings. Any other difference
changes the digest, so a license with an altered word, or a notice inside a longer sentence, intentionally does not
match.

Licenses and notices are usually embedded in other text, so the lookup covers the whole document, each paragraph, each
line, and each span of lines delimited by the opening and closing phrases of a known license.
"""

from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.llm.corpus import (
    bloom_left_join,
    select_keyed_texts,
    let,
    bloom_inner_join,
    row_key,
    clean_text,
)
from quakehouse.llm.known_licenses import (
    BOUNDARY_PHRASES,
    LICENSE_CATEGORIES,
    LICENSE_DIGESTS,
    NOTICE_PREFIXES,
    RIGHTS_RESERVED,
    licenses,
)
from quakehouse.sources.scratch import stage, stage_result

# Maps spelling variants to their canonical form. Applied as substring replacements on lowercased text.
EQUIVALENT_SPELLINGS = {
    "licenc": "licens",
    "https": "http",
    "owner": "holder",
    "dgement": "dgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "utilis": "utiliz",
    "favour": "favor",
    "whilst": "while",
    "programme": "program",
}

_RIGHTS_RESERVED_PHRASE = "allrightsreserved"
# A leading "copyright" is not enough to match: a line such as "copyright holders be liable" is part of the license text.
_COPYRIGHT_PATTERN = r"(?:copyright[ \t]*(?:\(c\)|©|\d{4}|[<\[{])|©|c\)[ \t]*\d{4}).*?(?=all rights reserved|$)"
_LIST_NUMBER_PATTERN = r"\d{1,2}[.)][ \t]"
_IGNORED_PREFIX_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n©]*+" + f"(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})"
)

# Canonical phrases before and after an owner name. Every license that names its owner contains the liability phrase.
_LIABILITY_PHRASE = "innoeventshall"
_OWNER_DELIMITERS = (
    ("neitherthename", "maybeusedtoendorse"),
    ("isprovidedby", "asisandany"),
    (_LIABILITY_PHRASE, "beliable"),
)
_OWNER_PATTERN = "|".join(
    f"(?<={before}).{{1,120}}?(?={after})" for before, after in _OWNER_DELIMITERS
)


def _canonicalize_lines(text: Column) -> Column:
    """Canonicalize the text, preserving line breaks."""
    text = F.regexp_replace(F.lower(text), _IGNORED_PREFIX_PATTERN, "")
    text = F.regexp_replace(
        F.replace(text, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def _digest_lines(lines: Column) -> Column:
    """Return the SHA-256 digest of canonicalized lines, ignoring line breaks and owner names.

    "All rights reserved" is treated as part of the copyright line and removed, unless it is the entire text.
    """

    def strip_attribution(joined: Column) -> Column:
        without_owner = F.when(
            joined.contains(_LIABILITY_PHRASE),
            F.regexp_replace(joined, _OWNER_PATTERN, ""),
        ).otherwise(joined)
        return F.when(joined == _RIGHTS_RESERVED_PHRASE, joined).otherwise(
            F.replace(without_owner, F.lit(_RIGHTS_RESERVED_PHRASE))
        )

    return F.sha2(let(F.replace(lines, F.lit("\n")), strip_attribution), 256)


def canonical_digest(text: Column) -> Column:
    """Return the hex-encoded SHA-256 digest of the canonicalized text."""
    return _digest_lines(_canonicalize_lines(text))


def build_default_catalog(spark: SparkSession) -> DataFrame:
    """Build the default license catalog.

    It contains the ``text`` of each notice and short license, with and without a title, and the ``digest`` of each long
    license.
    """
    rows = []
    for spdx_id, category, aliases, texts in licenses():
        base_row = {
            "license": spdx_id,
            "category": category,
            "text": None,
            "digest": None,
        }
        text_parts = (
            *product(NOTICE_PREFIXES, [spdx_id, *aliases]),
            *product(["", spdx_id, *aliases], texts),
        )
        rows += [
            base_row | {"text": f"{prefix}\n{body}"} for prefix, body in text_parts
        ]
        rows += [
            base_row | {"digest": digest} for digest in LICENSE_DIGESTS.get(spdx_id, ())
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of full license texts, named like ``Apache-2.0.txt``, and union it with the default catalog.

    Each file's category is looked up by name in the default catalog, ignoring any ``-only`` or ``-or-later`` suffix.
    Unknown names get a null category.
    """
    category_map = F.create_map(
        *(
            F.lit(value)
            for spdx_id, category, _, _ in licenses()
            for value in (spdx_id, category)
        )
    )
    license_name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    category = category_map[F.regexp_replace(license_name, "-(only|or-later)$", "")]
    texts = spark.read.text(path, wholetext=True).select(
        license_name, category, "value"
    )
    return texts.toDF("license", "category", "text").unionByName(
        build_default_catalog(spark), allowMissingColumns=True
    )


def _extract_license_candidates(lines: Column) -> Column:
    """Extract spans of whole canonical lines from a known license's opening phrase to its closing phrase.

    Matching is independent of line wrapping. The text is split at each opening phrase, which keeps the runtime linear
    even if that phrase repeats without a closing phrase.
    """

    def extract_spans(joined: Column, start_phrase: str, end_phrase: str) -> Column:
        start_pattern, end_pattern = (
            r"\n*+".join(phrase) for phrase in (start_phrase, end_phrase)
        )
        parts = F.split(lines, f"(?md)^(?={start_pattern})")
        spans = F.transform(
            parts,
            lambda part: F.regexp_extract(
                part, rf"(?msd)\A{start_pattern}.*?{end_pattern}$", 0
            ),
        )
        return F.when(joined.contains(start_phrase), spans).otherwise(F.array())

    boundaries = [
        (start.replace(" ", ""), end.replace(" ", ""))
        for start, end in BOUNDARY_PHRASES
    ]
    return let(
        F.replace(lines, F.lit("\n")),
        lambda joined: F.concat(
            *(extract_spans(joined, *phrases) for phrases in boundaries)
        ),
    )


def _match_catalog(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    provided_digest = F.col("digest") if "digest" in catalog.columns else F.lit(None)
    digest = (
        F.when(F.col("text").isNull(), provided_digest)
        .otherwise(canonical_digest(clean_text()))
        .alias("digest")
    )
    catalog_digests = stage(
        catalog.where(F.col("license").isNotNull())
        .select("license", "category", digest)
        .distinct()
    )
    valid_digests = catalog_digests.where(F.col("digest") != F.sha2(F.lit(""), 256))

    def digest_segments(lines: Column) -> Column:
        segments = F.concat(
            F.array(lines),
            F.split(lines, "\n\n"),
            F.split(lines, "\n"),
            _extract_license_candidates(lines),
        )
        return F.transform(F.array_distinct(segments), _digest_lines)

    segment_digests = F.posexplode(
        let(_canonicalize_lines(F.col("text")), digest_segments)
    ).alias("unit", "digest")
    return bloom_inner_join(
        select_keyed_texts(docs).select("key", segment_digests), valid_digests, "digest"
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, most restrictive ``category`` and ``is_license_text`` flag.

    ``is_license_text`` is true if the entire text matches a catalog entry. Rows with no match, including those with
    null or empty text, get an empty license array and a null category. "All rights reserved" is reported only if no
    other license matches. Rows are processed independently, and only ``doc_id`` and ``text`` are read from ``docs``.

    ``catalog`` must have ``license``, ``category`` and ``text`` columns. A row with null text may instead supply a
    ``canonical_digest`` value in an optional ``digest`` column. Rows with no license name or no content are ignored,
    and a category that is not in ``LICENSE_CATEGORIES`` ranks as the most restrictive.
    """
    spark = docs.sparkSession
    strictness = F.nullif(
        F.array_position(F.lit(list(LICENSE_CATEGORIES)), F.col("category")), F.lit(0)
    )
    match_struct = F.struct(
        F.coalesce(strictness, F.lit(len(LICENSE_CATEGORIES) + 1)).alias("strictness"),
        "category",
        "license",
    )

    def aggregate_matches() -> DataFrame:
        matches = _match_catalog(
            docs, build_default_catalog(spark) if catalog is None else catalog
        )
        matches_by_key = matches.groupBy("key").agg(
            F.collect_set(match_struct).alias("found"),
            (F.min("unit") == 0).alias("whole"),
        )
        granted_licenses = F.filter("found", lambda x: x.license != RIGHTS_RESERVED)
        return matches_by_key.withColumn(
            "found",
            F.when(F.size(granted_licenses) > 0, granted_licenses).otherwise(
                F.col("found")
            ),
        )

    return bloom_left_join(
        docs.select(row_key()), stage_result(spark, aggregate_matches)
    ).select(
        "key.doc_id",
        F.coalesce(F.sort_array(F.array_distinct("found.license")), F.array()).alias(
            "licenses"
        ),
        F.array_max("found").category.alias("category"),
        F.coalesce("whole", F.lit(False)).alias("is_license_text"),
    )
