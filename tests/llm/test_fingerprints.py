import math
import random
import zlib

from pyspark.sql import functions as F

from farehouse.llm import fingerprints
from farehouse.llm.fingerprints import (
    digest_distance,
    digest_similarity,
    quartile_digest,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.rows import make_df


def digest_by_hand(text: str | None) -> str:
    content = (text or "").encode()
    padded, counts = bytes(4) + content, [0] * 256
    for (a, b), multiplier in zip(
        fingerprints._TRIPLETS, fingerprints._HASH_MULTIPLIERS.tolist()
    ):
        for first, second, current in zip(padded[a:], padded[b:], content):
            counts[
                (first | second << 8 | current << 16) * multiplier % 2**32 >> 24
            ] += 1
    q1, q2, q3 = quartiles = sorted(counts)[63:255:64]
    codes = [sum(count > quartile for quartile in quartiles) for count in counts]
    high, low = (
        int("".join(str(code >> bit & 1) for code in codes), 2) for bit in (1, 0)
    )
    log_length = int(math.log(1 + len(content), 1.3))
    ratios = f"{15 * q1 // max(q3, 1):x}{15 * q2 // max(q3, 1):x}"
    return (
        f"{zlib.crc32(content) & 255:02x}{log_length:02x}{ratios}{high:064x}{low:064x}"
    )


def reference_difference(left: str, right: str) -> int:
    def decode(digest: str) -> list[int]:
        high = int(digest[6:70], 16)
        low = int(digest[70:], 16)
        return [2 * (high >> bit & 1) + (low >> bit & 1) for bit in range(256)]

    diffs = [
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in [(2, 4), (4, 5), (5, 6)]
    ]
    header_dist = (left[:2] != right[:2]) + sum(
        diff * 12 if diff > 1 else diff for diff in diffs
    )
    body_dist = sum(
        [0, 1, 2, 6][abs(a - b)] for a, b in zip(decode(left), decode(right))
    )
    return min(header_dist + body_dist, fingerprints.MAX_DISTANCE)


def test_digest_matches_reference_implementation(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        *(prose(rng, rng.randint(1, 300), "bb") for _ in range(30)),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "fingerprint")
    digests = dict(docs.select("doc_id", quartile_digest("text")).collect())
    assert digests == dict(enumerate(map(digest_by_hand, texts)))
    assert make_documents(spark, []).select(quartile_digest("text")).collect() == []


def test_distance_matches_reference_implementation(spark):
    rng = random.Random(3)
    digests = [
        digest_by_hand(prose(rng, num_words)) for num_words in (0, 1, 5, 80, 90, 3000)
    ]
    pairs = [(a, b) for a in digests for b in digests]
    df = make_df(spark, "a string, b string", [*pairs, (None, digests[0])])
    distances = [
        row[0] for row in df.select(digest_distance("a", F.col("b"))).collect()
    ]
    assert distances == [*(reference_difference(*pair) for pair in pairs), None]
    assert {0, fingerprints.MAX_DISTANCE} <= set(distances)


def test_similarity_decreases_with_edit_size(spark):
    rng = random.Random(4)
    text = prose(rng, 400)
    replacement = prose(rng, 400, "cc")
    pairs = [
        (text, text[: len(text) - n] + replacement[:n]) for n in (0, 30, 600, len(text))
    ]
    digests = make_df(spark, "a string, b string", pairs).select(
        *map(quartile_digest, "ab")
    )
    scores = [
        row[0]
        for row in digests.toDF(*"ab").select(digest_similarity("a", "b")).collect()
    ]
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] >= 0
