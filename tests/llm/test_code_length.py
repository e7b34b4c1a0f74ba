"""Document scores against a model that is worked out directly from all training texts. The texts are made up."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from revcycle.llm import lm_score


def symbol(byte: int) -> int:
    return lm_score.END[0] if bytes([byte]) in lm_score.MARKS else byte


def plain_score(body: bytes, after: dict[bytes, Counter]) -> float:
    """Log10 probability of a marked text's bytes: escape to shorter contexts, without the bytes that longer ones had seen."""
    padded, total = body[:1] * (lm_score.ORDER - 1) + body, 0.0
    for at in range(lm_score.ORDER, len(padded)):
        byte, left_out = symbol(padded[at]), set()
        for order in range(lm_score.ORDER, -1, -1):
            seen = {b: n for b, n in after[padded[at - order : at]].items() if b not in left_out}
            n, kinds = sum(seen.values()), len(seen)
            if byte in seen:
                total += math.log10(seen[byte] / (n + kinds))
                break
            if kinds:
                total += math.log10(kinds / (n + kinds))
            left_out |= set(seen)
        else:
            total -= math.log10(lm_score.SYMBOLS - len(left_out))
    return total


def test_scores_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "BLOCK_BYTES", 300)
    pick = random.Random(2)
    texts = [" ".join(pick.choices(["the", "a", "barn", "Bar", "élan", "no\tnon", "zz9"], k=pick.randrange(12))) for _ in range(60)] + ["", "new words qqq", None]
    docs = [(i, t) for i, t in enumerate(texts)]
    rows = lm_score.score_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    learned = [t or "" for i, t in docs if zlib.crc32(str(i).encode()) % 10]
    leads = lm_score.leading_words(spark.createDataFrame([(t,) for t in learned], "item string").select(F.col("item").cast("binary")))
    body = {t: lm_score.marked((t or "").encode(), leads) for t in texts}
    after: dict[bytes, Counter] = defaultdict(Counter)
    classes = Counter(body[t][0] for t in map(lambda t: t if t in body else None, learned))
    for text in learned:
        padded = body.get(text, body[None])[:1] * (lm_score.ORDER - 1) + body.get(text, body[None])
        for at in range(lm_score.ORDER, len(padded)):
            for order in range(lm_score.ORDER + 1):
                after[padded[at - order : at]][symbol(padded[at])] += 1
    alpha, kinds = lm_score.ALPHA, len(lm_score.MARKS)
    for r in rows:
        own = body[texts[r.doc_id]]
        naming = math.log10((classes[own[0]] + alpha) / (len(learned) + alpha * kinds))
        assert abs(r.score - naming - plain_score(own, after)) < 1e-6
        assert r.n_tokens == len((texts[r.doc_id] or "").split()) + 1
