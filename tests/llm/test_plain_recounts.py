"""Whole results against plain recomputations, and texts of over a million characters."""

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from pitchstar.llm import decontamination, language, line_dedup, near_duplicates, quality, repeats, secrets, url_filter


def one_word_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_repeated_lines_equal_comparing_all_lines(spark):
    # Made-up lines: copies of a few, with up to two words changed, added or taken out.
    rng = random.Random(11)
    base = [[f"{name}{k}" for k in range(rng.randint(2, 14))] for name in "abcdefghijkl"]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.choice((0, 1, 1, 2))):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choice(([], ["new"], [f"own{rng.randrange(9)}"]))
            words = words or ["left"]
        return " ".join(words)

    texts = ["\n".join(line() for _ in range(rng.randint(1, 5))) for _ in range(120)]
    seen, expected = [], {}
    for doc_id, text in enumerate(texts):
        kept = []
        for own in text.split("\n"):
            words = own.split()
            near = (x for x in seen if len(x) >= line_dedup.NEAR_WORDS <= len(words) and one_word_apart(x, words))
            if len(words) < line_dedup.LEAST_WORDS or not (words in seen or any(near)):
                kept.append(own)
            seen.append(words)
        if kept:
            expected[doc_id] = ("\n".join(kept), text.count("\n") + 1 - len(kept))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeated_lines(docs).collect()} == expected


def plain_templates(urls, rules):
    """(host, path, verdict) of every url by one pass over dictionaries."""
    rows, shapes, own, every = [], Counter(), Counter(), Counter()
    for url in urls:
        host, path = re.match(r"[^:]*://([^/]*)(.*)", url).groups()
        fitting = [r for r in rules if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        rule = max(fitting, key=lambda r: len(r.host + r.path), default=None)
        shape = tuple("*" if re.search("[0-9]", x) else x for x in path.split("/") if x)
        rows.append((host, path, rule and rule.verdict, shape))
        for k, segment in enumerate(shape):
            own[host, shape[:k], segment] += 1
            every[host, shape[:k]] += 1

    def template(host, shape):
        shares = [own[host, shape[:k], x] / every[host, shape[:k]] for k, x in enumerate(shape)]
        return tuple(x if share >= url_filter.LEAST_SHARE else "*" for x, share in zip(shape, shares))

    labels = defaultdict(lambda: [0, 0])
    for host, _, verdict, shape in rows:
        count = labels[host, template(host, shape)]
        count[0] += verdict is not None
        count[1] += verdict == "block"
    overall = sum(b for _, b in labels.values()) / sum(n for n, _ in labels.values())

    def parent(names):
        last = max((k for k, x in enumerate(names) if x != "*"), default=None)
        return tuple("*" if k == last else x for k, x in enumerate(names))

    pools, merged, group = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0]), {}
    for (host, names), count in labels.items():
        for k in (0, 1):
            pools[host, parent(names)][k] += count[k]
    for (host, names), (n, blocked) in labels.items():
        total, total_blocked = pools[host, parent(names)]
        share = total_blocked / max(total, 1)
        alike = n > 0 and abs(blocked - share * n) <= url_filter.SAME * math.sqrt(share * (1 - share) * n)
        group[host, names] = (host, parent(names), None if alike else names)
        merged[group[host, names]][0] += n
        merged[group[host, names]][1] += blocked
    for host, path, verdict, shape in rows:
        n, blocked = merged[group[host, template(host, shape)]]
        purity = (blocked + url_filter.SMOOTHING * overall) / (n + url_filter.SMOOTHING)
        yield host, path, verdict or ("block" if purity >= url_filter.PURITY else "allow")


def test_url_verdicts_equal_a_plain_tree(spark):
    # Made-up sites whose sections are blocked at different rates.
    rng = random.Random(3)
    rates = {"ads": 95, "promo": 93, "news": 5, "blog": 8, "none": 0}
    urls = []
    for _ in range(3000):
        section = rng.choice(list(rates))
        mark = "" if section == "none" else rng.choice(("", "bad" if rng.randrange(100) < rates[section] else "good"))
        host = rng.choice(("a.site", "b.a.site", "c.site"))
        urls.append(f"http://{host}/{section}/{mark}{rng.randrange(10**6)}" + rng.choice(("", "/", "/" + rng.choice("xyz") * 3)))
    urls += ["http://a.site", "http://d.site/", *(f"http://c.site/rare{c}/page" for c in "abcdefgh")]
    rules = [url_filter.Rule("block", "site", f"/{x}/bad") for x in rates] + [url_filter.Rule("allow", "site", f"/{x}/good") for x in rates]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.url_verdicts(pages, tuple(rules)).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["verdict"]) for r in judged] == list(plain_templates(urls, rules))
    assert {r["verdict"] for r in judged if r["rule"] is None} == {"allow", "block"}


def test_quality_verdicts_equal_plain_quartiles(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    groups = {r["doc_id"]: (r["lang"], r["source"]) for r in docs.select("doc_id", "lang", "source").collect()}
    lines = {r["doc_id"]: r["n_lines"] for r in quality.with_measures(docs).select("doc_id", "n_lines").collect()}
    judged = quality.quality_verdicts(docs).collect()

    def rates(r):
        n = max(r["n_words"], 1)
        return r["n_symbols"] / n, r["n_repeat_words"] / n, r["n_dup_lines"] / max(lines[r["doc_id"]], 1), r["word_chars"] / n

    members = defaultdict(list)
    for r in judged:
        if not r["base_failed"]:
            for group in ((), groups[r["doc_id"]][:1], groups[r["doc_id"]]):
                members[group].append(rates(r))

    def middle_and_spread(group, k):
        values = sorted(x[k] for x in members[group])
        low, middle, high = (values[math.ceil(p * len(values)) - 1] for p in (0.25, 0.5, 0.75))
        return middle, 2 * min(middle - low, high - middle)

    def kept(r):
        lang, source = groups[r["doc_id"]]
        for k, least in enumerate(quality.RATES.values()):
            middle, spread = middle_and_spread((), k)
            for group in ((lang,), (lang, source)):
                n = len(members[group])
                weight = n * n / (n * n + quality.HALF_SAY**2)
                own = middle_and_spread(group, k)
                middle, spread = middle + (own[0] - middle) * weight, spread + (own[1] - spread) * weight
            if abs(rates(r)[k] - middle) > spread / 2 + quality.REACH * max(spread, least):
                return False
        return True

    assert {r["doc_id"]: r["kept"] for r in judged} == {r["doc_id"]: not r["base_failed"] and kept(r) for r in judged}
    assert {r["kept"] for r in judged if not r["base_failed"]} == {True, False}


def test_very_long_texts(spark):
    # A made-up text of 1.5 million characters that holds a test item, a made-up key and a repeated passage.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(220_000)]
    item, key = " ".join(words[1000:1040]), "AKIA" + "Z" * 20
    text = "\n".join(" ".join(words[k : k + 20]) for k in range(0, len(words), 20)) + f"\n{item} {key}"
    passage = text[700_000:701_000]
    rows = [(1, text, "en", "a"), (2, passage, "en", "a"), (3, text + " x", "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(2).cache()
    tests = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {r["doc_id"]: len(r["spans"]) for r in secrets.find_secrets(docs).collect()} == {1: 1, 2: 0, 3: 1}
    assert {r["doc_id"]: r["n_words"] for r in quality.quality_verdicts(docs).collect()}[1] == 220_041
    assert {r["doc_id"] for r in decontamination.contaminated(docs, tests).collect()} == {1, 3}
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()} == {1: 1, 2: 2, 3: 1}
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeats.without_repeats(docs).collect()} == {1: b"", 2: b"", 3: b" x"}
    assert line_dedup.without_repeated_lines(docs).where("doc_id = 1").first()["text"] == text
    assert {r["lang_pred"] for r in language.identify(docs, language.train(docs.where(F.col("doc_id") == 2))).collect()} == {"en"}
