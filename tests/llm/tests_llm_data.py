import random


def labelled_texts(spark, n=600):
    """Invented texts; some hold an insult, and the poor ones are mostly symbols."""
    pick, rows = random.Random(5), []
    for i in range(n):
        words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(pick.randint(20, 80))]
        toxic, quality = int(pick.random() < 0.3), int(pick.random() < 0.5)
        if toxic:
            words[pick.randrange(len(words))] = pick.choice(["blockhead", "nitwit"])
        rows.append((i, " ".join(w if quality else w + "#$%" for w in words), toxic, quality))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(r[0], r[2], r[3]) for r in rows], "doc_id long, toxic int, quality int")
