"""Column expressions that generate surrogates with the same kind, script and format as an entity."""

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.llm import pii_patterns as kinds

_KINDS = kinds.CONTEXT_FREE_KINDS + kinds.CONTEXT_DEPENDENT_KINDS
_SEPARATORS = r"[^\p{L}\d]"
_DIGITS = "0123456789"

# Pairs of a pattern for a lowercase character and its replacement alphabet. Vowels map to
# vowels, so that generated names are pronounceable.
_ALPHABETS = (
    (r"\d", _DIGITS),
    (r"[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгджзклмнпрстфхчш"),
    (r"[αάεέηήιίοόυύωώ]", "αεηιουω"),
    (r"\p{IsGreek}", "βγδζθκλμνξπρτφχ"),
    (r"\p{IsArmenian}", "".join(map(chr, range(ord("ա"), ord("ֆ") + 1)))),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)


def classify_mention(mention: Column) -> Column:
    return F.coalesce(
        *(F.when(mention.rlike(f"^(?:{k.shape})$"), k.name) for k in _KINDS)
    )


def canonicalize_mention(mention: Column, kind: Column) -> Column:
    """Normalise a mention to the canonical value shared by all mentions of its entity."""
    is_number = kind.isin(kinds.CARD, kinds.IBAN, kinds.NATIONAL_ID, kinds.PHONE)
    return (
        F.when(is_number, F.regexp_replace(mention, r"[^+A-Z\d]", ""))
        .when(kind.isin(kinds.EMAIL, kinds.IPV6), F.lower(mention))
        .otherwise(mention)
    )


def apply_mention_format(mention: Column, value: Column, surrogate: Column) -> Column:
    """Apply the separators and case of ``mention`` to the surrogate of its canonical ``value``."""
    surrogate_chars = F.regexp_replace(surrogate, _SEPARATORS, "")

    def count_alphanumerics(prefix_length: Column) -> Column:
        return F.length(
            F.regexp_replace(F.left(mention, prefix_length), _SEPARATORS, "")
        )

    def replace_character(character: Column, index: Column) -> Column:
        replacement = _match_case(
            character,
            F.substr(surrogate_chars, count_alphanumerics(index + 1), F.lit(1)),
        )
        return F.when(character.rlike(_SEPARATORS), character).otherwise(replacement)

    lengths_match = count_alphanumerics(F.length(mention)) == F.length(surrogate_chars)
    formatted = F.array_join(F.transform(F.split(mention, ""), replace_character), "")
    return F.when((mention != value) & lengths_match, formatted).otherwise(surrogate)


def hmac_sha256(message: Column, key: bytes) -> Column:
    """Return the hex HMAC-SHA-256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def substitute_given_name(name: Column, key: bytes) -> Column:
    """Map a name to the next of the same script and gender in a keyed cycle, avoiding collisions."""
    names, successors = [], []
    for group in kinds.GIVEN_NAMES.values():
        cycle = sorted(
            group,
            key=lambda given_name: hmac.digest(key, given_name.encode(), "sha256"),
        )
        names += cycle
        successors += cycle[1:] + cycle[:1]
    return F.try_element_at(F.map_from_arrays(F.lit(names), F.lit(successors)), name)


def generate_surrogate(value: Column, kind: Column, seed: Column) -> Column:
    """Generate a value in the same format, randomising its identifying parts with ``seed``."""
    prefix = _extract_by_kind(
        value, kind, {k.name: f"^(?:{k.kept_start})" for k in _KINDS if k.kept_start}
    )
    suffix = _extract_by_kind(
        value, kind, {k.name: f"(?:{k.kept_end})$" for k in _KINDS if k.kept_end}
    )
    body_length = F.length(value) - F.length(prefix) - F.length(suffix)
    body = F.substr(value, F.length(prefix) + 1, body_length)

    def generate_character(character: Column, index: Column) -> Column:
        lower = F.lower(character)
        is_hex_letter = kind.isin(kinds.IPV6, kinds.SECRET) & lower.between("a", "f")
        alphabet = F.coalesce(
            F.when(is_hex_letter, "abcdef"),
            *(F.when(lower.rlike(pattern), letters) for pattern, letters in _ALPHABETS),
            character,
        )
        position = F.pmod(F.xxhash64(seed, index), F.length(alphabet)).cast("int") + 1
        return _match_case(character, F.substr(alphabet, position, F.lit(1)))

    surrogate = F.concat(
        prefix,
        F.array_join(F.transform(F.split(body, ""), generate_character), ""),
        suffix,
    )
    return F.when(kind == kinds.IPV4, _generate_ipv4_surrogate(value, seed)).otherwise(
        surrogate
    )


def with_check_digits(value: Column, kind: Column) -> Column:
    """Recompute check digits: Luhn for card numbers and mod-97 for IBANs."""
    payload = F.left(value, F.length(value) - 1)
    weighted = F.transform(
        F.split(F.reverse(payload), ""),
        lambda digit, index: digit.cast("int") * (2 - index % 2),
    )
    zero = F.lit(0).cast("long")
    luhn_sum = F.aggregate(
        weighted, zero, lambda acc, x: acc + x % 10 + F.floor(x / 10)
    )
    card = F.concat(payload, F.pmod(-luhn_sum, F.lit(10)).cast("string"))

    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))
    rearranged = F.split(F.concat(account, country, F.lit("00")), "")
    remainder = F.aggregate(
        F.transform(
            rearranged, lambda character: F.conv(character, 36, 10).cast("int")
        ),
        zero,
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )
    iban = F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
    return (
        F.when(kind == kinds.CARD, card).when(kind == kinds.IBAN, iban).otherwise(value)
    )


def _generate_ipv4_surrogate(address: Column, seed: Column) -> Column:
    """Generate an IPv4 address that preserves the number of digits in each octet."""

    def generate_octet(octet: Column, index: Column) -> Column:
        min_value = F.element_at(F.lit([0, 10, 100]), F.length(octet))
        range_size = F.element_at(F.lit([10, 90, 156]), F.length(octet))
        return (min_value + F.pmod(F.xxhash64(seed, index), range_size)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _extract_by_kind(value: Column, kind: Column, patterns: dict[str, str]) -> Column:
    """Extract the match of the pattern for ``kind``, or an empty string if there is no pattern or match."""
    matches = (
        F.when(kind == name, F.regexp_extract(value, patterns[name], 0))
        for name in patterns
    )
    return F.coalesce(*matches, F.lit(""))


def _match_case(reference: Column, character: Column) -> Column:
    return F.when(reference != F.lower(reference), F.upper(character)).otherwise(
        character
    )
