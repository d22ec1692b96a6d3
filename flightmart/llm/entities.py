"""Regex patterns and column expressions for detecting PII and secrets in text."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class EntityPattern(NamedTuple):
    """Java regexes for an entity's sensitive ``value`` and its non-sensitive prefix, ``lead``."""

    kind: str
    value: str
    lead: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL_LOCAL_PART = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}"
_HEXTET = r"(?::\p{XDigit}{1,4})"
# Global, link-local and private IPv6 prefixes, which distinguish addresses from code like a::b.
_IPV6_PREFIX = r"(?i:[23]\p{XDigit}{3}|fe80|f[cd]\p{XDigit}{2})"

PATTERNS = (
    EntityPattern(
        "email", rf"{_EMAIL_LOCAL_PART}@(?:{_DOMAIN_LABEL}\.){{1,8}}\p{{L}}+"
    ),
    EntityPattern(
        "secret",
        r"(?=[A-Za-z_+/.-]{0,40}\d|[\w+/-]{20})[\w+/.-]{7,}[\w+/]",
        r"""(?i:(?:api|access|secret)[_-]?key|secret|token|password)["']? ?[:=] ?["']?""",
    ),
    EntityPattern(
        "secret", r"[\w-]{16,}", r"(?:AKIA|gh[opsu]_|sk[_-]|xox[abp]-|Bearer )"
    ),
    EntityPattern(
        "iban", r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2}(?: ?\d{4}){1,5}(?: ?\d{1,3})?"
    ),
    EntityPattern("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern("ipv6", rf"\p{{XDigit}}{{1,4}}+{_HEXTET}{{7}}"),
    EntityPattern("ipv6", rf"{_IPV6_PREFIX}{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}}"),
    EntityPattern("card", r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
    EntityPattern("ssn", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern("phone", r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"),
    EntityPattern("phone", r"\+\d(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,13}"),
)
# Entity kinds whose spaces, dots, hyphens and parentheses are formatting, not part of the value.
FORMATTED_KINDS = ("iban", "card", "ssn", "phone")
SEPARATOR_PATTERN = "[ ().-]"

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Barbara Camille Carmen Claudia Elizabeth Emily Emma Isabel Jane "
    "Jennifer Jessica Julia Laura Linda Lucía Margaret Maria Marie Mary Monika Olivia Patricia "
    "Sabine Sarah Sophie Susan Ursula",
    (
        "Latin",
        "male",
    ): "Andrew Antonio Carlos Charles Daniel David François George Jacques James "
    "Javier John José Joseph Juan Jürgen Klaus Matthew Michael Miguel Paul Peter Pierre Richard "
    "Robert Stefan Thomas William",
    ("Cyrillic", "female"): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}
# Honorifics that precede a name.
_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Господин Госпожа"
)

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_GIVEN_NAME = "(?:{})".format("|".join(" ".join(GIVEN_NAMES.values()).split()))
_TITLE = r"(?:{})\.? ".format("|".join(_TITLES.split()))
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
_INITIALS = r"(?:(?![IVX])\p{Lu}\. ){0,3}+"
_NEXT_PERSON = rf"{_TITLE}|{_GIVEN_NAME} \p{{Lu}}"
# Match a title or known given name, any further given names, then one or two more names, since a
# surname may be compound or follow an unlisted given name. Roman numerals do not count as initials.
_PERSON = rf"(?=\p{{Lu}}){_START}(?:(?:{_TITLE}){{1,3}}+|(?={_GIVEN_NAME} \p{{Lu}}))"
_PERSON += rf"((?:{_GIVEN_NAME} (?=\p{{Lu}})){{0,3}}+{_INITIALS}{_NAME}"
_PERSON += rf"(?: (?!{_NEXT_PERSON}){_INITIALS}{_NAME})?){_END}"
_STRUCTURED_PII = "|".join(f"{pattern.lead}(?:{pattern.value})" for pattern in PATTERNS)


def has_mentions(text: Column) -> Column:
    """Return whether ``mention_pattern`` matches anywhere in the text; false for null."""
    # Prefilter: every structured pattern requires one of these, and checking them is much cheaper.
    is_candidate = (
        text.rlike(r"[\d@:=_-]") | text.contains("AKIA") | text.contains("Bearer ")
    )
    has_structured_pii = is_candidate & text.rlike(
        f"{_START}(?:{_STRUCTURED_PII}){_END}"
    )
    return F.coalesce(has_structured_pii | text.rlike(_PERSON), F.lit(False))


def mention_pattern(text: Column) -> Column:
    """Build a per-text regex matching ``PATTERNS`` and each word of the full names in the text.

    For example, ``Smith`` alone matches if the text contains ``Mary Smith`` or ``Mrs Smith``.
    Initials are not matched. A capitalised word right after a name is treated as part of it, since
    redacting an extra word is safer than leaking a surname.
    """
    full_names = F.regexp_extract_all(text, F.lit(_PERSON), 1)
    names = F.array_distinct(
        F.regexp_extract_all(F.array_join(full_names, " "), F.lit(_NAME), 0)
    )
    alternatives = F.concat_ws(
        "|", F.lit(_STRUCTURED_PII), F.sort_array(names, asc=False)
    )
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def parse_mention(mention: Column) -> Column:
    """Parse a match into a struct of its entity ``kind`` and the prefix of its value, ``lead``."""

    def build_struct(kind: Column, lead: Column) -> Column:
        return F.struct(kind.alias("kind"), lead.alias("lead"))

    name_kind = F.when(mention.rlike(f"^{_GIVEN_NAME}$"), "given_name").otherwise(
        "surname"
    )
    parsed = build_struct(name_kind, F.lit(""))
    for pattern in reversed(PATTERNS):
        anchored_regex = f"^({pattern.lead})(?:{pattern.value})$"
        candidate = build_struct(
            F.lit(pattern.kind), F.regexp_extract(mention, anchored_regex, 1)
        )
        parsed = F.when(mention.rlike(anchored_regex), candidate).otherwise(parsed)
    return parsed


def canonicalize(kind: Column, value: Column) -> Column:
    """Lowercase an entity value and, for ``FORMATTED_KINDS``, strip its separators."""
    stripped = F.when(
        kind.isin(*FORMATTED_KINDS), F.regexp_replace(value, SEPARATOR_PATTERN, "")
    )
    return F.lower(stripped.otherwise(value))
