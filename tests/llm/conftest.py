import os
import random

import pytest

WORDS = "the river runs past old stone walls while seven boats wait under grey skies near a quiet harbour town".split()


def invented_text(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Invented texts with odd rows: null, empty, blank, repeated, edited and very long ones."""
    base = invented_text(1, 300)
    words = base.split()
    edited = " ".join([*words[:150], "changed", *words[151:]])
    passage = invented_text(2, 70)
    return [
        (0, base), (1, base), (2, edited), (3, None), (4, ""), (5, " \n\t "), (6, "two words"), (7, "Two  words"),
        (8, invented_text(3, 80) + " " + passage), (9, passage + "\n" + invented_text(4, 90)), (10, "A b\x00c ⁄ 日本 é́ 'tis we'll"),
        (11, "x " * 3000), (12, invented_text(5, 20_000)), (None, invented_text(6, 60)), (14, invented_text(7, 60)), (14, invented_text(8, 60)),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use inside."""
    rows = [(i, t, 1, "x", 2.0) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, spans string, component double").repartition(3)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
