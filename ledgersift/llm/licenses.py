"""The licence of every file in a set of repositories, with built-in functions only.

Passages with legal wording are compared with templates by the cosine of sparse TF-IDF vectors. A
file without a notice of its own takes the licence file of the nearest directory above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    try_element_at,
    xxhash64,
)

from ledgersift.functions.formulas import aggregate
from ledgersift.llm.license_templates import default_templates
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import MaterializedFrame, advance, save

UNKNOWN_LICENSE = "NOASSERTION"
LEGAL_TERMS_PATTERN = "licen[cs]|copyright|rights reserved|warrant|permi[st]|distribut|public domain|gpl|cc[ -]by|cc0 "

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying|copyright)([-_][\w.-]*|\.(txt|md|rst|lesser|lib|mit|bsd))?$"
_SOURCE_FILE_PATTERN = (
    r"(?i)\.(c|cc|cpp|cs|go|h|java|js|json|php|py|rb|rs|sh|ts|xml|ya?ml)$"
)
# Lines without legal wording that a header may have between two lines with it.
_MAX_HEADER_GAP = 4
# A licence explains a passage if a template of its holds nearly as much of it as the closest one does.
_UNEXPLAINED_FRACTION = 0.1
_SPDX_TAG = "SPDX-License-Identifier:"


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """The damped frequency `tf` of each `term` of each `text`: its words and pairs of adjacent words."""
    spelled = "replace(lower(text), 'licenc', 'licens')"
    words = (
        rf"regexp_extract_all({spelled}, r'[\p{{L}}\p{{N}}]+(?:\.[0-9]+)?', 0) AS words"
    )
    pairs = "transform(words, (word, i) -> concat(word, ' ', get(words, i + 1)))"
    terms = texts.selectExpr(*keys, words).selectExpr(
        *keys, f"explode(concat(words, {pairs})) AS term"
    )
    hashed = terms.filter("term IS NOT NULL").withColumn("term", xxhash64("term"))
    return aggregate(hashed, [*keys, "term"], {"tf": "1 + ln(count(*))"})


def _build_inverted_index(templates: DataFrame) -> MaterializedFrame:
    """For each term and template, the term's `idf` and its `weight` in the template's unit vector.

    Rarity is counted in licences, so wording that all of them share weighs least.
    """
    texts = templates.select("license", "text").dropna().distinct()
    licenses = texts.select("license").distinct().count()
    terms = _compute_term_frequencies(
        texts.withColumn("template", xxhash64("license", "text")), "license", "template"
    )
    idf = f"1 + ln({licenses + 1} / (1 + size(collect_set(license) OVER (PARTITION BY term)))) AS idf"
    weight = (
        "tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template)) AS weight"
    )
    return save(
        terms.selectExpr("*", idf).selectExpr(
            "term", "idf", "license", "template", weight
        )
    )


def match_templates(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> MaterializedFrame:
    """The closest `license` for each row of (`passage`, `text`) whose `similarity` is high enough.

    Only terms that a passage shares with a template meet. A term that no template has, such as an
    author's name, counts towards the passage's length with the lowest weight. `evidence` is the length
    of the passage's vector along the template, so a longer match has more. `explained_by` lists the
    licences whose own wording could account for the passage.
    """
    index = _build_inverted_index(templates)
    rarities = index.rows.select("term", "idf").distinct()
    weighted = lookup_join(
        _compute_term_frequencies(passages, "passage"),
        rarities,
        ["term"],
        "left",
        index.count,
    )
    vectors = weighted.selectExpr(
        "passage", "term", "tf * coalesce(idf, 1) AS value"
    ).selectExpr("*", "sqrt(sum(value * value) OVER (PARTITION BY passage)) AS norm")
    shared = lookup_join(
        vectors, index.rows.drop("idf"), ["term"], "inner", index.count
    )
    scores = {
        "similarity": "round(sum(value * weight / norm), 9)",
        "evidence": "round(sum(value * weight), 9)",
    }
    cosines = aggregate(
        shared,
        ["passage", "license", "template"],
        scores | {"held": "sum(pow(value / norm, 2))"},
    )
    rivals = aggregate(
        cosines,
        ["passage"],
        {"found": "collect_list(struct(similarity, evidence, license, held))"},
    )
    close = rivals.selectExpr("*", "array_max(found) AS best").filter(
        col("best.similarity") >= min_similarity
    )
    explaining = (
        f"filter(found, one -> one.held >= best.held - {_UNEXPLAINED_FRACTION}).license"
    )
    explained_by = f"array_sort(array_distinct({explaining})) AS explained_by"
    return advance(
        index, close.selectExpr("passage", "best.*", explained_by).drop("held")
    )


def _candidate_passages_sql(wording: str) -> str:
    """SQL for the parts of a whole `text` that may be a notice: sentences, paragraphs and headers.

    A header is a run of lines with legal wording. A licence file is also taken as a whole, and each licence
    in an SPDX expression as a tag of its own.
    """
    legal = f"filter(transform(lines, (line, i) -> if(line RLIKE {wording}, i, -1)), i -> i >= 0)"
    starts = f"filter(legal, (i, k) -> coalesce(i - get(legal, k - 1) > {_MAX_HEADER_GAP + 1}, true))"
    ends = f"filter(legal, (i, k) -> coalesce(get(legal, k + 1) - i > {_MAX_HEADER_GAP + 1}, true))"
    runs = f"zip_with({starts}, {ends}, (a, b) -> array_join(slice(lines, a + 1, b - a + 1), '\\n'))"
    headers = f"transform(array(split(text, '\\n')), lines -> transform(array({legal}), legal -> {runs})[0])[0]"
    sentences = r"split(text, r'\n|(?<=[.!?])\s+')"
    paragraphs = r"split(text, r'\n[^\p{L}\p{N}\n]*\n')"
    parts = f"filter(concat({sentences}, {paragraphs}), part -> part RLIKE {wording})"
    expressions = f"array_join(regexp_extract_all(text, '{_SPDX_TAG}(.*)', 1), ' ')"
    operands = rf"array_except(regexp_extract_all({expressions}, r'\w[\w.+-]*', 0), array('AND', 'OR', 'WITH'))"
    tags = f"transform({operands}, operand -> concat('{_SPDX_TAG} ', operand))"
    found = f"if(text RLIKE {wording}, concat({parts}, {headers}, {tags}), array())"
    return f"array_distinct(concat({found}, if(is_license_file, array(text), array())))"


def _extract_file_passages(
    files: DataFrame, id_column: str, legal_wording: str
) -> DataFrame:
    """Each file's `place` and its candidate `passages`. This is the only step that reads the texts."""
    steps = r"filter(split(path, r'[/\\]'), step -> step NOT IN ('', '.'))"
    named = files.select(
        col(id_column).alias("id"),
        col("repo").cast("string"),
        col("path").cast("string"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        lit(f"(?i){legal_wording}").alias("wording"),
    ).selectExpr("*", f"{steps} AS steps")
    name = coalesce(try_element_at("steps", lit(-1)), lit(""))
    return named.withColumn(
        "is_license_file",
        name.rlike(_LICENSE_FILE_PATTERN) & ~name.rlike(_SOURCE_FILE_PATTERN),
    ).selectExpr(
        "id",
        "repo",
        "path",
        "is_license_file",
        "if(size(steps) > 0, struct(repo, slice(steps, 1, size(steps) - 1) AS steps), NULL) AS place",
        f"{_candidate_passages_sql('wording')} AS passages",
    )


def _match_file_licenses(
    located: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Add the `own` match with the most evidence to each file, and all its `licenses` that this does not explain.

    Equal passages are scored once.
    """
    found = located.selectExpr("row", "explode(passages) AS text").selectExpr(
        "*", "md5(text) AS passage"
    )
    matches = match_templates(
        found.drop("row").dropDuplicates(["passage"]), templates, min_similarity
    )
    matched = lookup_join(
        found.drop("text"), matches.rows, ["passage"], "inner", matches.count
    )
    gathered = {
        "own": "max(struct(evidence, similarity, license))",
        "found": "collect_set(struct(license, explained_by))",
    }
    further = "filter(found, one -> NOT array_contains(one.explained_by, own.license)).license"
    licenses = f"array_sort(array_union(array(own.license), {further})) AS licenses"
    own = advance(
        matches,
        aggregate(matched, ["row"], gathered).selectExpr("row", "own", licenses),
    )
    return lookup_join(located.drop("passages"), own.rows, ["row"], "left", own.count)


def _find_nearest_license_files(files: DataFrame) -> MaterializedFrame:
    """For each `place`, the licence file `above` it. Directories are joined, however many files they hold."""
    gathered = {
        "main": "max(struct(own, path))",
        "licenses": "array_sort(array_distinct(flatten(collect_set(licenses))))",
    }
    directories = aggregate(files.filter("is_license_file"), ["place"], gathered)
    declared = save(
        directories.selectExpr(
            "place", "struct(main.own AS own, main.path AS path, licenses) AS file"
        )
    )
    places = files.select("place").dropna().distinct()
    ancestors = places.selectExpr(
        "place", "explode(sequence(0, size(place.steps))) AS depth"
    ).selectExpr(
        "*",
        "struct(place.repo AS repo, slice(place.steps, 1, depth) AS steps) AS ancestor",
    )
    covered = lookup_join(
        ancestors,
        declared.rows.toDF("ancestor", "file"),
        ["ancestor"],
        "inner",
        declared.count,
    )
    return advance(
        declared, aggregate(covered, ["place"], {"above": "max_by(file, depth)"})
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = 0.6,
    id_column: str = "doc_id",
    legal_wording: str = LEGAL_TERMS_PATTERN,
) -> DataFrame:
    """One row per row of (`id_column`, `repo`, `path`, `text`), with the licence that applies to it.

    `origin` says where `license` comes from: the file's own `notice`, which may stand anywhere in its
    text, its being a `license file`, or being `inherited` from the nearest licence file at or above its
    directory. `license_path` names that file, and `similarity` is the cosine that it reached. Of several
    notices in a file, or licence files in a directory, the longest match wins, then the last by name.
    `licenses` lists them all, so that a restrictive one is never hidden behind the winner.

    A licence file that matches no template is NOASSERTION and still hides those further up. All four
    columns are null where nothing applies. A null text is empty, null repositories count as one, a file
    without a path inherits nothing, and repeated rows get equal results. `templates` has a `license` and
    a `text` per row; only passages that match the pattern `legal_wording` are compared with them.
    Other columns are ignored, whatever their names, and an empty table gives no rows.
    """
    templates = (
        default_templates(files.sparkSession) if templates is None else templates
    )
    located = save(
        _extract_file_passages(files, id_column, legal_wording).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    scanned = advance(
        located, _match_file_licenses(located.rows, templates, min_similarity)
    ).rows
    nearest = _find_nearest_license_files(scanned)
    decided = lookup_join(
        scanned, nearest.rows, ["place"], "left", nearest.count
    ).selectExpr(
        "*",
        "if(is_license_file OR own IS NOT NULL, struct(own, path, licenses), above) AS source",
        "CASE WHEN is_license_file THEN 'license file' WHEN own IS NOT NULL THEN 'notice' "
        "WHEN above IS NOT NULL THEN 'inherited' END AS origin",
    )
    return decided.selectExpr(
        "id",
        "repo",
        "path",
        f"if(source IS NULL, NULL, coalesce(source.own.license, '{UNKNOWN_LICENSE}')) AS license",
        "source.own.similarity AS similarity",
        "origin",
        "source.path AS license_path",
        "coalesce(source.licenses, array()) AS licenses",
    ).withColumnRenamed("id", id_column)
