"""Small synthetic corpora and shared helpers for the corpus operator tests."""

import random
import re
import string

from orderloom.sources.literals import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "one",
    "É é x y 😀 \x00",
    "a\r\nb\r\n",
]
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_literal_df(spark, list(rows), "doc_id long, text string")


def make_documents_df(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def prose(seed, num_words):
    """Generate text of ``num_words`` random words built from common English syllables."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text):
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def has_efficient_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)
