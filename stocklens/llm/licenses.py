"""License detection for files, using only DataFrame operations.

License files are matched against full license texts, and passages of other files against notice
templates, both by TF-IDF cosine similarity. SPDX tags are accepted as written. A file that declares
no license inherits from the license file in its nearest enclosing directory.
"""

from collections.abc import Iterable
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    exists,
    explode,
    flatten,
    greatest,
    isnotnull,
    lit,
    lower,
    max_by,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from stocklens.llm import template_matching as matching
from stocklens.llm.columns import (
    literal_table,
    sanitize_text,
    restore_columns,
    stash_columns,
)
from stocklens.llm.license_templates import (
    PROPRIETARY,
    build_standard_templates,
    load_standard_texts,
)
from stocklens.llm.steps import as_table
from stocklens.operators.joins import lookup

UNRECOGNISED = "NOASSERTION"

# Matches e.g. LICENSE, MIT-LICENSE, LICENSE-2.0.txt and COPYING.LESSER, but not license.py.
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)([^/]+[-_.])?((un)?licen[sc]e|copying)([-_0-9]([^/.]|\.(?=[0-9]))*+)?"
    r"(\.(lesser|lib|mit|isc|(apache|bsd|cc|[al]?gpl|mpl)[-v0-9.]*))?(\.(txt|md|rst))?\z"
)

# Split into blocks (delimited by lines with no letters or digits), lines, and sentences per line.
PASSAGE_SPLIT_PATTERNS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"\n|(?<=[.!?]) +(?=\p{Lu})")

SPDX_ID_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?"
# Only a comment terminator may follow a tag. Anything else is treated as an ordinary passage.
SPDX_TAG_PATTERN = (
    r"SPDX-License-Identifier:[ \t]*"
    rf"(\(*{SPDX_ID_PATTERN}\)*(?:[ \t]+(?i:AND|OR|WITH)[ \t]+\(*{SPDX_ID_PATTERN}\)*)*+)"
    r"(?![^\p{L}\p{N}\n]*+[\p{L}\p{N}])"
)

# A copy of a license may differ in its title, copyright holder and a few words. This matters more
# in a short text than in a long one, so the tolerance is a squared vector norm equivalent to about
# 150 rare terms. Long related licenses, such as the GNU family, differ by more than that.
MIN_TEXT_SIMILARITY = 0.8
TEXT_ALLOWANCE = 1500

# Unknown licenses quote and resemble known ones, so in a license file with no full-text match, a
# notice counts only if it reaches this similarity or covers this fraction of the file. Within a
# text that mentions a license, "all rights reserved" is treated as boilerplate.
VERBATIM_SIMILARITY = 0.98
MAIN_LICENSE_SHARE = 1 / 3


def _select_best_finding(
    findings: DataFrame, group_col: str, licenses: Column, *extra_cols: str
) -> DataFrame:
    """Select one finding per group, preferring license grants, then the strongest evidence.

    ``licenses`` is an aggregate expression for the licenses to list alongside the finding.
    """
    fields = ["license", "similarity", "evidence", *extra_cols]
    is_fallback = col("license").isin(PROPRIETARY, UNRECOGNISED)
    best_finding = matching.min_struct_by(is_fallback, -col("evidence"), *fields)
    aggregated = findings.groupBy(group_col).agg(
        best_finding, licenses.alias("licenses")
    )
    license_ids = when(size("licenses") > 0, col("licenses")).otherwise(
        array("first.license")
    )
    license_ids = sort_array(array_distinct(license_ids)).alias("licenses")
    return aggregated.select(
        group_col, *(f"first.{field}" for field in fields), license_ids
    )


def _non_fragment_licenses(matches: Column) -> Column:
    """Return the licenses of matches whose terms are not a strict subset of another match's.

    One line of a wrapped GPL header matches every GPL version, but is dropped because the full
    header's match contains all of its terms.
    """

    def is_fragment(match: Column, other: Column) -> Column:
        is_shorter = size(match["terms"]) < size(other["terms"])
        return is_shorter & (size(array_except(match["terms"], other["terms"])) == 0)

    non_fragments = F.filter(
        matches, lambda match: ~exists(matches, lambda m: is_fragment(match, m))
    )
    return non_fragments["license"]


def _is_license_file() -> Column:
    return col("file.path").rlike(LICENSE_FILE_PATTERN).eqNullSafe(True)


def _extract_candidates(
    files: DataFrame, prefilter: matching.PassagePrefilter
) -> DataFrame:
    """Materialize match candidates by ``kind``: whole license files, SPDX tags and passages."""
    text = col("text")
    is_license_file = col("is_license_file")

    def may_match(passage: Column) -> Column:
        return (
            is_license_file | prefilter.may_hold_match(passage)
        ) & prefilter.may_match(passage)

    untagged = regexp_replace(text, SPDX_TAG_PATTERN, "")
    passages = array_distinct(
        concat(*(split(untagged, pattern) for pattern in PASSAGE_SPLIT_PATTERNS))
    )
    full_text = when(is_license_file, array(text)).otherwise(array())
    by_kind = create_map(
        *(lit("whole"), full_text),
        *(
            lit("tag"),
            array_distinct(regexp_extract_all(text, lit(SPDX_TAG_PATTERN), 1)),
        ),
        *(lit("passage"), F.filter(array_union(full_text, passages), may_match)),
    )
    mentions_license = lower(text).contains(matching.LICENSE_KEYWORD_STEM)
    on_topic = (_is_license_file() | mentions_license).alias("on_topic")
    passage = struct(unhex(sha2(text, 224)).alias("digest"), on_topic)
    source = struct(
        octet_length(text).alias("size"), mentions_license.alias("says_license")
    )
    return as_table(
        files.withColumn("is_license_file", _is_license_file())
        .where(is_license_file | prefilter.may_hold_match(text))
        .withColumn("source", source)
        .select("file", "source", explode(by_kind).alias("kind", "texts"))
        .select("file", "source", "kind", explode("texts").alias("text"))
        .withColumn("passage", passage)
    )


def _deduplicate_passages(candidates: DataFrame) -> DataFrame:
    return candidates.select("passage", "text").dropDuplicates(["passage"])


def _match_full_texts(license_files: DataFrame, texts: DataFrame) -> DataFrame:
    """Match each license file to a full license text, or mark it as ``UNRECOGNISED``."""
    threshold = greatest(
        lit(MIN_TEXT_SIMILARITY), 1 - TEXT_ALLOWANCE / col("length") ** 2
    )
    index = matching.build_template_index(texts)
    matches = matching.nearest(
        _deduplicate_passages(license_files), index, threshold, lit(True)
    )
    findings = lookup(license_files.select("file", "passage"), matches, "passage")
    findings = findings.withColumn("names", array_compact(array("license")))
    return as_table(findings.fillna({"license": UNRECOGNISED, "evidence": 0.0}))


def _parse_spdx_tags(tags: DataFrame) -> DataFrame:
    """Return each SPDX expression verbatim, with its license identifiers in ``names``."""
    operands = regexp_replace(
        "text", rf"(?i)\s(?:WITH\s+{SPDX_ID_PATTERN}|AND\s|OR\s)", " "
    )
    max_scores = lit(1.0).alias("similarity"), lit(inf).alias("evidence")
    license_ids = regexp_extract_all(operands, lit(SPDX_ID_PATTERN), 0).alias("names")
    return tags.select("file", col("text").alias("license"), *max_scores, license_ids)


def _find_declared_licenses(
    files: DataFrame, templates: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Find the licenses declared in each ``file``, deduplicating candidates before matching."""
    index = matching.build_template_index(templates)
    candidates = _extract_candidates(
        files, matching.PassagePrefilter(files, index, min_similarity)
    )
    license_files, tags, passages = (
        candidates.where(col("kind") == k) for k in ("whole", "tag", "passage")
    )
    full_text_findings = _match_full_texts(license_files, texts)
    passages = lookup(
        passages, full_text_findings.dropna(subset="similarity"), "file", "left_anti"
    )

    unique_passages = _deduplicate_passages(passages)
    matches = matching.nearest(
        unique_passages, index, min_similarity, col("passage.on_topic")
    )
    matches = matching.with_shared_terms(matches, unique_passages, templates)
    is_main = ~_is_license_file() | (
        octet_length("text") >= col("source.size") * MAIN_LICENSE_SHARE
    )
    notices = lookup(
        passages.withColumn("is_main", is_main), matches, "passage", "inner"
    )
    is_boilerplate = (col("license") == PROPRIETARY) & col("source.says_license")
    notices = notices.where(
        col("is_main") | ((col("similarity") >= VERBATIM_SIMILARITY) & ~is_boilerplate)
    )

    findings = (
        notices.select("file", "license", "similarity", "evidence", "terms")
        .unionByName(full_text_findings, allowMissingColumns=True)
        .unionByName(_parse_spdx_tags(tags), allowMissingColumns=True)
    )
    notice_matches = collect_set(when(isnotnull("terms"), struct("license", "terms")))
    licenses = concat(
        _non_fragment_licenses(notice_matches), flatten(collect_set("names"))
    )
    return as_table(_select_best_finding(findings, "file", licenses))


def _directory_components(path: Column) -> Column:
    """Split a file path into its directory names, dropping the file name."""
    parts = split(path, "/")
    return F.filter(
        F.slice(parts, 1, size(parts) - 1), lambda part: ~part.isin("", ".")
    )


def _resolve_inherited_licenses(
    directories: DataFrame, declared: DataFrame
) -> DataFrame:
    """Return the finding of the nearest license file in each ``directory`` or its ancestors."""
    license_files = declared.where(_is_license_file()).withColumns(
        {
            "ancestor": _directory_components(col("file.path")),
            "license_path": col("file.path"),
        }
    )
    ancestors = (
        directories.distinct()
        .withColumn("depth", explode(sequence(lit(0), array_size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
    )
    licenses = flatten(collect_set("licenses"))
    directory_findings = _select_best_finding(
        license_files, "ancestor", licenses, "license_path"
    )
    return (
        lookup(ancestors, directory_findings, "ancestor", "inner")
        .groupBy("directory")
        .agg(
            max_by(_finding_struct("inherited", col("license_path")), "depth").alias(
                "inherited"
            )
        )
    )


def _finding_struct(origin: str, path: Column) -> Column:
    provenance = lit(origin).alias("origin"), path.alias("license_path")
    return struct("license", "similarity", *provenance, "licenses")


def scan_licenses(
    files: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    min_similarity: float = 0.65,
    texts: Iterable[tuple[str, str]] | None = None,
) -> DataFrame:
    """Add each file's ``license``, detected from its ``path`` and ``text``.

    ``origin`` is "declared" or "inherited", ``license_path`` is the declaring file, and
    ``similarity`` is the cosine similarity of the match. ``licenses`` is a sorted list of all
    licenses declared by the file or, if inherited, by that directory's license files. All five
    columns are null if no license is found. ``templates`` holds (license, notice) pairs and
    ``texts`` holds (license, full text) pairs; both default to the standard sets.

    A license file that matches a full text gets that license, regardless of others it mentions. A
    license file with no match is NOASSERTION, as are the files that inherit from it. The entire
    text is searched for tags and notices. When a file or directory has several findings, tags take
    precedence, and grants rank above "all rights reserved". Longer and closer matches are preferred
    next, with ties broken by name and path. A tag's ``license`` is its full expression, such as
    "MIT OR Apache-2.0", whether or not its identifiers are known.

    A single word of a longer template, such as the German "mit", counts as a notice only in a
    license file or in a passage that mentions a license.

    A null or empty text declares no license, and a null path inherits none. Rows with the same path
    are each evaluated on their own text. Long texts, duplicate rows, empty tables and extra columns
    follow the package conventions.
    """
    templates = build_standard_templates() if templates is None else templates
    templates = literal_table(files.sparkSession, templates, "license", "text")
    texts = load_standard_texts() if texts is None else texts
    texts = literal_table(files.sparkSession, texts, "license", "text")
    path = col("path").cast("string")
    text = sanitize_text("text")
    file_key = struct(path.alias("path"), xxhash64(text).alias("version"))
    df = stash_columns(
        files, file=file_key, text=text, directory=_directory_components(path)
    )

    declared = _find_declared_licenses(
        df.select("file", "text"), templates, texts, min_similarity
    )
    file_findings = declared.select(
        "file", _finding_struct("declared", col("file.path")).alias("declared")
    )
    df = lookup(
        df, _resolve_inherited_licenses(df.select("directory"), declared), "directory"
    )
    df = lookup(df, file_findings, "file").withColumn(
        "found", coalesce("declared", "inherited")
    )
    output_cols = ["license", "similarity", "origin", "license_path", "licenses"]
    return restore_columns(df.select("*", "found.*"), *output_cols)
