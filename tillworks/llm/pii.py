"""Replace personal data with keyed surrogates, in built-in functions only.

Every distinct entity of the corpus gets one surrogate, so its mentions still refer to the same
thing in every document. No two entities get the same one, and none gets the real value of another.
Only documents that hold personal data are shuffled; the others pass straight through.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm import pii_formats as formats
from tillworks.llm import pii_patterns as patterns
from tillworks.operators.joins import splittable_join, union_by_name
from tillworks.storage.scratch import materialize

_ENTITY_KEY_COLUMNS = ["kind", "value"]
_REPLACEMENTS_TYPE = "array<struct<start: int, kind: string, surrogate: string>>"
# Nearly every entity gets its first choice. The rest try more at a time, to need few passes.
_ATTEMPT_RANGES = (range(0, 1), range(1, 9), range(9, 73))
_TAG_DIGITS = 32


def replace_personal_data(
    docs: DataFrame, key: bytes, length_column: str | None = None
) -> DataFrame:
    """The rows of ``docs`` with all of their columns, and with surrogates in ``text``.

    It finds email and IP addresses, phone, card, bank account and social security numbers, access
    keys, and names after a title or with a common given name. Once a person is named in full, each
    word of that name is also replaced where it stands alone in the same document.

    A surrogate keeps the script, case and separators of its mention, the gender of a name, and
    valid check digits. Given names change places within a fixed list. If a format has no free
    value left, the entity becomes a keyed tag like ``<ipv4:3fa9...>``. The same ``key`` and corpus
    give the same result. The key is part of the query plan, so guard event logs as you guard it.

    Where a text changes, ``length_column`` gets its new number of characters. Null and empty texts
    stay as they are, repeated rows stay repeated, and no rows give none.
    """
    row = F.col("row").withField("text", F.col("text"))
    if length_column:
        new_length = F.length("text").cast(docs.schema[length_column].dataType)
        length = F.when(F.size("replacements") > 0, new_length).otherwise(
            row[length_column]
        )
        row = row.withField(length_column, length)
    return _apply_surrogates(docs, key).select(row.alias("row")).select("row.*")


def list_replacements(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, the ``text`` that `replace_personal_data` gives, and its ``replacements``.

    Each replacement has its ``kind``, the ``surrogate``, and the number of characters before it in
    the new text as ``start``. The real values appear nowhere in the result.
    """
    return _apply_surrogates(docs.select("doc_id", "text"), key).select(
        "row.doc_id", "text", "replacements"
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add a ``surrogate`` to each distinct ``kind`` and canonical ``value``."""
    digest = formats.hmac_sha256(F.concat_ws(":", *_ENTITY_KEY_COLUMNS), key)
    entities = materialize(
        entities.select(*_ENTITY_KEY_COLUMNS).distinct().withColumn("digest", digest)
    )
    is_given_name = F.col("kind") == patterns.GIVEN_NAME
    other_name = formats.substitute_given_name(F.col("value"), key)
    assigned = [
        entities.filter(is_given_name).select(
            *_ENTITY_KEY_COLUMNS, other_name.alias("surrogate")
        )
    ]

    waiting = entities.filter(~is_given_name)
    for attempts in _ATTEMPT_RANGES:
        if waiting.isEmpty():
            break
        real_values = entities.select(F.col("value").alias("surrogate"))
        taken = union_by_name(
            [real_values, *(done.select("surrogate") for done in assigned)]
        )
        assigned.append(
            materialize(_resolve_surrogate_collisions(waiting, attempts, taken))
        )
        waiting = materialize(waiting.join(assigned[-1], _ENTITY_KEY_COLUMNS, "anti"))

    tag = F.format_string("<%s:%s>", "kind", F.left("digest", F.lit(_TAG_DIGITS)))
    return union_by_name(
        [*assigned, waiting.select(*_ENTITY_KEY_COLUMNS, tag.alias("surrogate"))]
    )


def _resolve_surrogate_collisions(
    entities: DataFrame, attempts: range, taken: DataFrame
) -> DataFrame:
    """Give each free proposal to the entity that makes it first, and each entity its first win."""
    attempt = F.explode(F.sequence(F.lit(attempts[0]), F.lit(attempts[-1]))).alias(
        "attempt"
    )
    seed = F.concat("digest", F.col("attempt").cast("string"))
    proposals = (
        entities.select("*", attempt)
        .withColumn(
            "surrogate", formats.generate_surrogate(F.col("value"), F.col("kind"), seed)
        )
        .withColumn(
            "surrogate", formats.with_check_digits(F.col("surrogate"), F.col("kind"))
        )
    )
    claim = F.struct("attempt", "digest", *_ENTITY_KEY_COLUMNS)
    winners = materialize(
        proposals.groupBy("surrogate").agg(F.min(claim).alias("claim"))
    )
    free = winners.filter(~F.col("surrogate").isin(patterns.ALL_GIVEN_NAMES))
    free = free.join(taken, "surrogate", "anti").select("surrogate", "claim.*")
    return free.groupBy(*_ENTITY_KEY_COLUMNS).agg(
        F.min_by("surrogate", "attempt").alias("surrogate")
    )


def _apply_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """Each ``row`` as it was, with its new ``text`` and its ``replacements``."""
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row.text")
    is_affected = F.coalesce(~text.rlike(patterns.PII_FREE_TEXT), F.lit(False))
    none = F.array().cast(_REPLACEMENTS_TYPE).alias("replacements")
    unaffected = rows.filter(~is_affected).select("row", text.alias("text"), none)

    number = F.monotonically_increasing_id().alias("number")
    affected = rows.filter(is_affected).select(
        "row", number, _extract_name_words(text).alias("names")
    )
    pattern = _with_boundary_patterns(
        F.concat_ws("|", F.lit(patterns.IDENTIFIER), "names")
    )
    cut_up = affected.select(
        "number",
        F.col("row").withField("text", F.lit(None).cast("string")).alias("row"),
        F.regexp_extract_all(text, pattern, 0).alias("mentions"),
        F.split(text, pattern).alias("gaps"),
    )
    cut_up = materialize(cut_up)

    pieces = F.zip_with(
        "gaps", "replacements.surrogate", lambda gap, x: F.concat_ws("", gap, x)
    )
    replaced = cut_up.join(_build_replacements(cut_up, key), "number", "left")
    replaced = replaced.withColumn("replacements", F.coalesce("replacements", none))
    replaced = replaced.select(
        "row", F.array_join(pieces, "").alias("text"), "replacements"
    )
    return unaffected.union(replaced)


def _with_boundary_patterns(alternatives: Column) -> Column:
    return F.concat(
        F.lit(f"{patterns.BEFORE}(?:"), alternatives, F.lit(f"){patterns.AFTER}")
    )


def _extract_name_words(text: Column) -> Column:
    """The distinct words of the full names in a text. A word comes before its own beginnings."""
    people = F.regexp_extract_all(
        text, _with_boundary_patterns(F.lit(patterns.PERSON)), 0
    )
    words = F.regexp_extract_all(
        F.array_join(people, " "), F.lit(patterns.NAME_WORD), 0
    )
    return F.sort_array(F.array_except(words, F.lit(patterns.TITLES)), asc=False)


def _build_replacements(cut_up: DataFrame, key: bytes) -> DataFrame:
    """For each document's ``number``, what takes the place of its mentions, in their order."""
    gap_lengths = F.transform(
        F.slice("gaps", 1, F.size("mentions")), lambda gap: F.length(gap)
    )
    found = F.arrays_zip(F.col("mentions").alias("mention"), gap_lengths.alias("gap"))
    mention, kind, value, new = map(F.col, ("mention", "kind", "value", "surrogate"))
    mentions = cut_up.select("number", F.posexplode(found)).select(
        "number", "pos", "col.*"
    )
    mentions = mentions.withColumn("kind", formats.classify_mention(mention))
    mentions = materialize(
        mentions.withColumn("value", formats.canonicalize_mention(mention, kind))
    )

    spelled = splittable_join(
        mentions, assign_surrogates(mentions, key), _ENTITY_KEY_COLUMNS
    )
    spelled = spelled.withColumn(
        "surrogate", formats.apply_mention_format(mention, value, new)
    )
    end = F.sum(F.col("gap") + F.length(new)).over(
        Window.partitionBy("number").orderBy("pos")
    )
    placed = spelled.withColumn("start", (end - F.length(new)).cast("int"))
    in_order = F.sort_array(F.collect_list(F.struct("start", "kind", "surrogate")))
    return placed.groupBy("number").agg(in_order.alias("replacements"))
