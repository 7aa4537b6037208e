import pytest

WORDS = ("river stone garden window market letter winter morning silver bridge castle forest mountain harbour "
         "village candle mirror basket ribbon feather").split()


@pytest.fixture()
def documents(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names the operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x", 0, 1) for i, t in rows],
                                     "doc_id long, text string, id string, fingerprint int, component int")

    return make


@pytest.fixture()
def prose():
    """Invented text of ``n`` words; each seed gives other text."""
    import random

    def make(seed, n):
        chance = random.Random(seed)
        return " ".join(chance.choice(WORDS) + str(chance.randrange(50)) for _ in range(n))

    return make
