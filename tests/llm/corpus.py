"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import lit

from isotherm.frames import create_small_dataframe

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ki", "ko", "ru", "mi", "na", "to", "shi"],
    "sv": ["sven", "gård", "ström", "ör", "lund", "berg", "by", "hol"],
    "ру": ["ра", "бо", "та", "мир", "ко", "ст", "ник", "ов"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two words",
    "same same same same",
    "same same same same",
    "\n\nleading and trailing\r\n\n",
    "no\xa0break thin\u3000wide\x85next\x1cfile  and   spaces ",
    "ÉCOLE İstanbul ſ K é 👩\u200d👩\u200d👧 日本語のテキスト、です。",
    "nul\x00inside <|endoftext|> it's we're 1234567890",
    "12 345 -- !!!",
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "fingerprint lang_pred score token_ids n_tokens log_likelihood token_loss secrets size copies "
    "target component_id identity row rows key label draw count language group document id vector"
).split()


def prose(seed: int, words: int = 80, language: str = "ka") -> str:
    """Generate random text in a synthetic language, one sentence per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    sentences = (" ".join(tokens[start : start + 10]) for start in range(0, words, 10))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_and_long_texts() -> list[str | None]:
    return [*EDGE_CASE_TEXTS, prose(1, 200_000), "unbroken" * 40_000]


def make_documents_df(spark, texts, langs=None, sources=None, ids=None):
    rows = [
        (
            ids[i] if ids else i,
            text,
            langs[i] if langs else None,
            sources[i] if sources else None,
            None if text is None else len(text),
        )
        for i, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_COLUMNS).coalesce(2)


def with_conflicting_columns(docs):
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def column(df, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
