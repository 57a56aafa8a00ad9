"""Column expressions that generate keyed, format-preserving surrogates for PII."""

import hmac
import string
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    element_at,
    format_string,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    repeat,
    reverse,
    sha2,
    split,
    str_to_map,
    substring,
    substring_index,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
)

from tillway.llm.entities import CARD, EMAIL, IP_ADDRESS, IPV6_ADDRESS
from tillway.llm.names import NAME_GROUPS, SCRIPTS

# After this many collisions, a format is considered exhausted and each retry adds one character.
MAX_FORMAT_PRESERVING_ATTEMPTS = 6

_HMAC_BLOCK_BYTES = 64


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    block_key = key if len(key) <= _HMAC_BLOCK_BYTES else sha256(key).digest()
    padded_key = block_key.ljust(_HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def given_name_surrogate(key: bytes, name: Column) -> Column:
    """Map a given name to another of the same gender and script.

    The mapping is a keyed cyclic permutation, so names never collide or map to themselves.
    """
    pairs = []
    for group in NAME_GROUPS:
        cycle = sorted(
            group,
            key=lambda given_name: hmac.digest(key, given_name.encode(), "sha256"),
        )
        pairs += map(":".join, zip(cycle, cycle[1:] + cycle[:1]))
    return try_element_at(str_to_map(lit(",".join(pairs))), name)


def generate_surrogate_candidates(
    entities: DataFrame, key: bytes, attempt: int
) -> DataFrame:
    """Return ``kind``, ``identity`` and a ``surrogate`` derived from them, the key and the attempt.

    Replacements preserve character class (digit, vowel or consonant), script and case. Card numbers
    keep their network digit and Luhn validity. Email addresses keep their top-level domain, and
    addresses with the same domain get the same surrogate domain.
    """
    kind = col("kind")
    identity = col("identity")
    seed = col("seed")
    template = when(kind == EMAIL, substring_index(identity, "@", 1)).otherwise(
        identity
    )
    extra_chars = max(attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    last_alnum = regexp_extract(concat(lit("0"), template), r"(?s).*([\p{L}\d])", 1)
    seeded = entities.select(
        "kind",
        "identity",
        concat(template, repeat(last_alnum, extra_chars)).alias("template"),
        hmac_sha256(key, concat_ws(":", kind, lit(attempt), identity)).alias("seed"),
        regexp_extract(identity, r"@(.*)\.", 1).alias("domain"),
    )
    seeded = seeded.withColumns(
        {
            "scrambled": _scramble_chars(col("template"), seed, kind == IPV6_ADDRESS),
            "domain_seed": hmac_sha256(key, concat(lit("domain:"), "domain")),
        }
    )
    scrambled = col("scrambled")
    domain = _scramble_chars(col("domain"), col("domain_seed"))
    email = format_string(
        "%s@%s.%s", scrambled, domain, substring_index(identity, ".", -1)
    )
    surrogate = (
        when(kind == EMAIL, email)
        .when(
            kind == IP_ADDRESS,
            _ip_address_surrogate(identity, seed, any_width=extra_chars > 0),
        )
        .when(kind == CARD, _card_number_surrogate(identity, scrambled))
        .otherwise(scrambled)
    )
    return seeded.select("kind", "identity", surrogate.alias("surrogate"))


def _seeded_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), num_choices).cast("int")


def _replacement_alphabet(char: Column, is_hex: Column) -> Column:
    """Return the lowercase replacement alphabet for a character, or null for punctuation."""
    lower = F.lower(char)
    alphabet = when(char.rlike(r"\p{N}"), string.digits)
    alphabet = alphabet.when(is_hex & (char != ":"), "abcdef")
    for script in SCRIPTS:
        alphabet = alphabet.when(contains(lit(script.vowels), lower), script.vowels)
        alphabet = alphabet.when(
            char.rlike(rf"\p{{Is{script.name}}}"), script.consonants
        )
    return alphabet.when(char.rlike(r"\p{L}"), SCRIPTS[0].consonants)


def _scramble_chars(
    template: Column, seed: Column, known_hex: Column | bool = False
) -> Column:
    is_hex = (
        substring(template, 1, 256).rlike(r"\A(?=.*\d)\p{XDigit}{8,}\z") | known_hex
    )

    def replace_char(char: Column, position: Column) -> Column:
        def sample_char(alphabet: Column) -> Column:
            replacement = substring(
                alphabet, _seeded_index(seed, position, length(alphabet)) + 1, 1
            )
            return when(char == F.lower(char), replacement).otherwise(
                upper(replacement)
            )

        return coalesce(
            transform(array(_replacement_alphabet(char, is_hex)), sample_char)[0], char
        )

    return array_join(transform(split(template, ""), replace_char), "")


def _ip_address_surrogate(identity: Column, seed: Column, any_width: bool) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        if any_width:
            return _seeded_index(seed, position, lit(256)).cast("string")
        min_value = element_at(lit([1, 10, 100]), length(octet))
        num_choices = element_at(lit([9, 90, 155]), length(octet))
        return (min_value + _seeded_index(seed, position, num_choices)).cast("string")

    return array_join(transform(split(identity, r"\."), replace_octet), ".")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(char: Column, position: Column) -> Column:
        value = char.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value)


def _card_number_surrogate(identity: Column, scrambled: Column) -> Column:
    payload = concat(left(identity, lit(1)), substring(scrambled, 3, length(scrambled)))
    check_digit = pmod(
        _luhn_sum(identity) - _luhn_sum(concat(payload, lit("0"))), lit(10)
    )
    return concat(payload, check_digit.cast("string"))
