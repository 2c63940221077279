import os

import pytest

#: Texts made up for these tests: nulls, blanks, ties, repeats, other scripts and one very long text.
LINE = "This made-up notice stands at the foot of very many pages"
TEXTS = [
    None,
    "",
    " \t\n\n ",
    "a",
    "one two three four five six seven eight nine ten eleven twelve",
    "one two three four five six seven eight nine ten eleven twelve",
    "One two three four five six seven eight nine ten eleven TWELVE\n",
    f"Über  Straße 日本語 😀😀\n{LINE}\n{LINE.upper()} ",
    f"{LINE}\r\nécole ÉCOLE <|endoftext|> \x1c\0 it's",
    f"x\n  {LINE}\n",
    f"{LINE}\ny",
    f"z z z z z z z z z z z\n{LINE}",
    "long word " * 30_000 + "x" * 5_000,
]


@pytest.fixture(scope="session")
def docs(spark):
    """The texts with their position as doc_id, and columns whose names could clash."""
    rows = [(i, t, i, "s", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, _doc_id string, score double").repartition(3)


@pytest.fixture(scope="session")
def texts():
    return {i: t or "" for i, t in enumerate(TEXTS)}


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    return folder
