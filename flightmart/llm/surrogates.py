"""Generate keyed PII surrogates that preserve entity type, gender, script and format."""

import hmac
import unicodedata
from collections.abc import Sequence
from functools import reduce
from itertools import count
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.entities import GIVEN_NAMES, SEPARATOR_PATTERN, FORMATTED_KINDS
from flightmart.operators.parallelism import pushdown_barrier
from flightmart.scratch import materialize

# After this many collisions, treat the format's values as exhausted and allow a longer surrogate.
SAME_LENGTH_ATTEMPTS = 4

# Replacement vowels and consonants for each alphabet.
_ALPHABETS = {
    "Latin": ("aeiou", "bcdfghjklmnprstvwz"),
    "Cyrillic": ("аеиоуыэюя", "бвгдзклмнпрстфх"),
    "Greek": ("αεηιουω", "βγδζθκλμνπρτφχ"),
}
# (first code point, length) of a letter range, for scripts without a vowel/consonant split.
_LETTER_RANGES = {
    "Hebrew": (0x05D0, 27),
    "Arabic": (0x0627, 20),
    "Devanagari": (0x0915, 37),
    "Thai": (0x0E01, 46),
    "Hiragana": (0x3042, 82),
    "Katakana": (0x30A2, 82),
    "Han": (0x4E00, 200),
    "Hangul": (0xAC00, 200),
}
# Surname suffixes that indicate gender.
_GENDERED_SUFFIX = (
    "(?<=..)(?:ов|ова|ев|ева|ин|ина|ский|ская|ος|ης|ου|ski|ska|ová|dóttir)$"
)
_HEX_CLASSES = [("[0-9]", digits), ("[a-f]", "abcdef")]


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Add a ``surrogate`` to distinct rows of ``kind`` and canonical ``value``.

    Given names are permuted within their script and gender. Other surrogates are derived from the
    secret key and the value, and regenerated if they collide with a real value or an assigned
    surrogate. If several entities generate the same candidate, it goes to the one that sorts first.
    """
    name_mapping = _permute_given_names(secret_key)
    mapped_name = F.map_from_arrays(
        F.lit(list(name_mapping)), F.lit(list(name_mapping.values()))
    )[F.col("value")]
    entities = materialize(entities.select("kind", "value"))
    is_given_name = F.col("kind") == "given_name"
    assignments = [entities.filter(is_given_name).withColumn("surrogate", mapped_name)]
    reserved = entities.select(F.col("value").alias("surrogate"))
    pending = entities.filter(~is_given_name)
    for attempt in count():
        seed = F.sha2(
            F.concat_ws(
                "|", F.lit(_hmac_digest(secret_key, f"draw {attempt}")), "kind", "value"
            ),
            384,
        )
        candidates = pending.withColumn("seed", pushdown_barrier(seed))
        candidates = candidates.withColumn(
            "surrogate", pushdown_barrier(_generate_candidate(attempt))
        )
        accepted = materialize(
            candidates.filter(~F.col("surrogate").isin(list(name_mapping)))
            .join(reserved, "surrogate", "left_anti")
            .groupBy("surrogate")
            .agg(F.min(F.struct("kind", "value")).alias("entity"))
            .select("entity.*", "surrogate")
        )
        assignments.append(accepted)
        reserved = reserved.union(accepted.select("surrogate"))
        pending = materialize(pending.join(accepted, ["kind", "value"], "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)


def format_surrogate(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a canonical surrogate to match the original mention's separators and letter case."""

    def match_layout(char: Column, index: Column) -> Column:
        start = F.length(
            F.regexp_replace(F.left(mention, index + 1), SEPARATOR_PATTERN, "")
        )
        length = F.when(index + 1 < F.length(mention), 1).otherwise(F.length(surrogate))
        return F.when(char.rlike(SEPARATOR_PATTERN), char).otherwise(
            surrogate.substr(start, length)
        )

    def match_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    with_separators = F.array_join(F.transform(F.split(mention, ""), match_layout), "")
    formatted = F.when(kind.isin(*FORMATTED_KINDS), with_separators).otherwise(
        surrogate
    )
    return F.array_join(
        F.zip_with(F.split(mention, ""), F.split(formatted, ""), match_case), ""
    )


def _hmac_digest(secret_key: str, message: str) -> str:
    return hmac.digest(secret_key.encode(), message.encode(), "sha256").hex()


def _permute_given_names(secret_key: str) -> dict[str, str]:
    """Map each given name to the next in a keyed cycle of its group, so none maps to itself."""
    name_mapping = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.lower().split(), key=lambda name: _hmac_digest(secret_key, name)
        )
        name_mapping.update(zip(cycle, [*cycle[1:], cycle[0]]))
    return name_mapping


def _generate_candidate(attempt: int) -> Column:
    """Generate a candidate surrogate from each row's ``kind``, ``value`` and ``seed``."""
    kind, value = F.col("kind"), F.col("value")
    extra_length = max(0, attempt - SAME_LENGTH_ATTEMPTS + 1)
    # Preserve card networks, country codes, top-level domains and gendered suffixes.
    prefix_patterns = {"card": "^.", "iban": "^....", "phone": r"^(?:\+[17]|\+..|[01])"}
    suffix_patterns = {"email": r"\.[^.]+$", "surname": _GENDERED_SUFFIX}
    prefix, suffix = (
        _extract_by_kind(patterns) for patterns in (prefix_patterns, suffix_patterns)
    )
    middle = value.substr(
        F.length(prefix) + 1, F.length(value) - F.length(prefix) - F.length(suffix)
    )
    middle = F.concat(
        middle, F.repeat(F.regexp_extract(middle, r"[\p{L}\p{N}]", 0), extra_length)
    )
    body = F.when(
        kind.isin("secret", "ipv6") & value.rlike("^[0-9a-f:-]+$"),
        _randomize_characters(middle, _HEX_CLASSES),
    )
    candidate = F.concat(
        prefix,
        body.otherwise(_randomize_characters(middle, _character_classes())),
        suffix,
    )

    def finalize(text: Column) -> Column:
        return (
            F.when(kind == "card", _with_luhn_digit(text))
            .when(kind == "iban", _with_iban_check_digits(text))
            .when(kind == "ipv4", _generate_ipv4_address(extra_length))
            .otherwise(F.rpad(text, F.length(value) + extra_length, "0"))
        )

    return F.transform(F.array(candidate), finalize)[0]


def _extract_by_kind(patterns: dict[str, str]) -> Column:
    matches = [
        F.when(F.col("kind") == kind, F.regexp_extract("value", pattern, 0))
        for kind, pattern in patterns.items()
    ]
    return F.coalesce(*matches, F.lit(""))


def _character_classes() -> list[tuple[str, str]]:
    """Return a (regex, replacement characters) pair for each character class."""
    classes = [(r"\p{N}", digits)]
    letters = [chr(code_point) for code_point in range(0x500)]
    for script, (vowels, consonants) in _ALPHABETS.items():
        vowel_variants = "".join(
            c for c in letters if unicodedata.normalize("NFD", c)[0] in vowels
        )
        classes += [(f"[{vowel_variants}]", vowels), (rf"\p{{Is{script}}}", consonants)]
    for script, (first, length) in _LETTER_RANGES.items():
        classes.append(
            (rf"\p{{Is{script}}}", "".join(map(chr, range(first, first + length))))
        )
    return [*classes, (r"\p{L}", _ALPHABETS["Latin"][1])]


def _seeded_int(index: Column, upper_bound: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", index), F.lit(upper_bound))


def _randomize_characters(text: Column, classes: Sequence[tuple[str, str]]) -> Column:
    """Randomize each character within its class, leaving unmatched characters unchanged."""

    def sample_char(pool: str, index: Column) -> Column:
        return F.substring(F.lit(pool), _seeded_int(index, len(pool)) + 1, 1)

    def replace_char(char: Column, index: Column) -> Column:
        candidates = [
            F.when(char.rlike(pattern), sample_char(pool, index))
            for pattern, pool in classes
        ]
        return F.coalesce(*candidates, char)

    return F.array_join(F.transform(F.split(text, ""), replace_char), "")


def _generate_ipv4_address(expansion: int) -> Column:
    """Generate same-length octets, falling back to any length and, as a last resort, above 255."""

    def replace_octet(octet: Column, index: Column) -> Column:
        if expansion:
            return _seeded_int(
                index, 256 << max(0, expansion - 4 * SAME_LENGTH_ATTEMPTS)
            )
        min_value, range_size = (
            F.lit(values)[F.length(octet) - 1]
            for values in ([1, 10, 100], [9, 90, 155])
        )
        return min_value + _seeded_int(index, range_size)

    return F.array_join(
        F.transform(F.split("value", r"\."), replace_octet).cast("array<string>"), "."
    )


def _with_luhn_digit(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (2 - index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    payload = F.left(number, F.length(number) - 1)
    weighted_digits = F.transform(F.split(F.reverse(payload), ""), weight_digit)
    total = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    country = F.left(iban, F.lit(2))
    bban = F.substr(iban, F.lit(5))
    remainder = F.aggregate(
        F.split(F.concat(bban, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), bban)
