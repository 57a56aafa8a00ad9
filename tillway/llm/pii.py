"""PII pseudonymization with keyed surrogates, using only built-in Spark functions.

Placeholders such as ``[EMAIL]`` train a model to emit placeholders and make entities
indistinguishable. A surrogate instead preserves the type, format, script and gender of the
original. An entity gets the same surrogate in all documents, and distinct entities never share one.

Surrogates are assigned per distinct entity, so even a very frequent entity is a single row until
the final joins, where adaptive query execution handles the skewed keys.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    upper,
    when,
    zip_with,
)

from tillway.llm.entities import (
    CASELESS_KINDS,
    GIVEN_NAME,
    NUMBER_KINDS,
    parse_mentions,
    mention_pattern,
)
from tillway.llm.frames import (
    left_join_lookup,
    row_key,
    checkpoint_to_parquet,
    with_struct_fields,
)
from tillway.llm.names import GIVEN_NAMES
from tillway.llm.surrogates import given_name_surrogate, generate_surrogate_candidates
from tillway.plans.workspace import materialize

MAX_ATTEMPTS = 40


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``n_replaced``, the number of mentions.

    Covers names, email and IP addresses, phone, card, account and social security numbers, and
    credentials. Texts without PII, including null and empty ones, are unchanged. Each row is
    rewritten based on its own text, so ids may be null or duplicated.

    Anyone with the key can test guesses of the original values. The key appears in the query plan
    and mentions are written to the shared folder, so treat event logs and that folder as being as
    sensitive as the input.
    """
    text = col("text").cast("string")
    matches = posexplode(regexp_extract_all(text, mention_pattern(text), 0))
    mentions = docs.select(row_key().alias("row"), matches.alias("number", "mention"))
    mentions = checkpoint_to_parquet(parse_mentions(mentions), "mentions")

    entities = (
        mentions.filter(col("kind") != GIVEN_NAME).select("kind", "identity").distinct()
    )
    surrogate = coalesce("surrogate", given_name_surrogate(key, col("identity")))
    replacement = concat("lead", _format_surrogate(surrogate), "tail").alias(
        "replacement"
    )
    sorted_replacements = sort_array(collect_set(struct("number", replacement)))
    replacements_by_row = (
        mentions.join(assign_surrogates(entities, key), ["kind", "identity"], "left")
        .groupBy("row")
        .agg(sorted_replacements["replacement"].alias("replacements"))
    )

    joined, lookup_col = left_join_lookup(docs, row_key(), replacements_by_row)
    replacements = col(lookup_col)["replacements"]
    rewritten = _interleave(split(text, mention_pattern(text)), replacements)
    result = struct(
        when(replacements.isNull(), text).otherwise(rewritten).alias("text"),
        coalesce(array_size(replacements), lit(0)).cast("long").alias("n_replaced"),
    )
    return with_struct_fields(joined, result, ["text", "n_replaced"]).drop(lookup_col)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``identity``) a ``surrogate`` that is unique within its kind.

    Surrogates never collide with real identities. Each attempt generates one candidate per pending
    entity. On a collision, the smallest identity gets the unused surrogate and the others retry.
    """
    pending = originals = materialize(entities)
    reserved = originals.select("kind", col("identity").alias("surrogate"))
    assigned = []
    for attempt in range(MAX_ATTEMPTS):
        candidates = (
            generate_surrogate_candidates(pending, key, attempt)
            .groupBy("kind", "surrogate")
            .agg(F.min("identity").alias("identity"))
        )
        available = materialize(candidates).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        assigned.append(
            materialize(available.filter(~col("surrogate").isin(GIVEN_NAMES)))
        )
        pending = materialize(
            pending.join(assigned[-1], ["kind", "identity"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
        reserved = reserved.unionByName(assigned[-1].drop("identity"))
    raise RuntimeError(
        f"some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _interleave(segments: Column, values: Column) -> Column:
    return array_join(zip_with(segments, values, lambda x, y: concat_ws("", x, y)), "")


def _format_surrogate(surrogate: Column) -> Column:
    """Format a surrogate to match the separators or uppercasing of the mention's body."""
    kind, body = col("kind"), col("body")
    with_separators = _interleave(split(body, r"\d"), split(surrogate, ""))
    return (
        when(kind.isin(*NUMBER_KINDS), with_separators)
        .when(kind.isin(*CASELESS_KINDS) & (body == upper(body)), upper(surrogate))
        .otherwise(surrogate)
    )
