"""Small test corpora. All texts, names and numbers are synthetic."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.rows import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for four synthetic languages.
SYLLABLES = {
    "en": "th er on an re he in ed ing ly".split(),
    "de": "sch ung ein ver be ge keit ü ä tz".split(),
    "fr": "eau oi eux é è ment que ou ç ai".split(),
    "es": "ción ado os as ñ ue ll rr ja í".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "a",
    "two words",
    "12345 ...",
    "tie tie tie tie",
    "It's THEY'LL we've I'd 'tis ''s  's\n't 'S 're're 'l",
    "  lead  and\n\n\ntrail \t \n",
    "nul\x00byte \x1c\x85\xa0\u2028\u3000 \u200bwide\ufeff",
    "日本語のテキスト 😀👩‍👩‍👧 ÄÖß İ ﬁ ½²Ⅷ٣ e\u0301 \U000105c0\U00011bf0",
    "<s> </s> <unk> <0x41> <|endoftext|> ▁mark▁▁ \ufffd",
    "z" * 5000,
    " " * 3000 + "=" * 3000,
]


def generate_text(language: str, num_words: int, seed: int) -> str:
    rng = Random(f"{language} {seed}")
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def generate_random_strings(
    alphabet: Sequence[str], count: int, longest: int = 30
) -> list[str]:
    rng = Random(7)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(longest))) for _ in range(count)
    ]


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, "doc_id long, text string", list(enumerate(texts)))


def generate_multilingual_rows(
    doc_counts: dict[str, int], num_words: int = 60
) -> list[tuple]:
    """Generate ``DOCUMENT_SCHEMA`` rows with the given number of documents per language."""
    languages = [
        language for language, count in doc_counts.items() for _ in range(count)
    ]
    texts = [
        generate_text(language, num_words, i) for i, language in enumerate(languages)
    ]
    return [(i, text, languages[i], "web", len(text)) for i, text in enumerate(texts)]


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ``doc_id`` order: scalars for one column, tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
