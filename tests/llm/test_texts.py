"""Operators that judge or change texts, against brute-force versions."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pitchstar.llm import decontamination, language, line_dedup, near_duplicates, quality, repeats, secrets, url_filter


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# The credentials below are made up for the test.
SECRETS = [
    (1, "x é api_key: 'abcdef12' AKIA" + "Z" * 16 + " " + "0a" * 12),
    (2, "PASSWORD=short token=longer1 secret:no"),
    (3, "-----BEGIN RSA PRIVATE KEY----- https://user:pass@host/"),
    (4, None),
    (5, ""),
]


def test_secrets_equal_a_full_search(spark, odd):
    docs = odd.select("doc_id", "text").unionByName(spark.createDataFrame(SECRETS, "doc_id long, text string"))
    found = Counter(
        (r["doc_id"], tuple((x["kind"], x["start"], x["end"]) for x in r["spans"])) for r in secrets.find_secrets(docs).collect()
    )
    expected = Counter()
    for doc_id, text in docs.collect():
        spans = [
            (m.start(), order, rule.kind, m.end())
            for order, rule in enumerate(secrets.RULES)
            for m in re.finditer(rule.pattern, text or "", rule.flags)
            if len(m[rule.group]) >= rule.least
        ]
        expected[doc_id, tuple((kind, a, b) for a, _, kind, b in sorted(spans))] += 1
    assert found == expected
    assert secrets.trigram_query(secrets.RULES[2]) is None and secrets.trigram_query(secrets.RULES[0])


def test_measures_equal_plain_counts(spark, odd):
    more = [(None, "a a a a a\n\n \n a\x0b\x1cb\n a\x0b\x1cb"), (5, ""), (6, " \xe9 \U0001f600|| b"), (7, None)]
    docs = odd.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    for row in quality.with_measures(docs).collect():
        text, words = row["text"] or "", words_of(row["text"])
        lines = [line for line in text.split("\n") if words_of(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(row[name] for name in quality.MEASURES) == expected


def test_quality_follows_the_labels(spark, data_dir, empty):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    judged = quality.quality_verdicts(docs).join(labels, "doc_id").where("not base_failed")
    good, bad = (judged.where(f"quality = {k}").agg(F.avg(F.col("kept").cast("int"))).first()[0] for k in (1, 0))
    assert good > 0.99 and bad < 0.05
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.quality_verdicts(empty).count() == 0


def test_quality_of_small_and_mixed_groups(spark):
    # Made-up documents: good ones have different words, junk has symbols between them.
    good = " ".join(f"w{k:04d}" for k in range(60))
    junk = good.replace(" ", " #$ ")
    groups = {  # (lang, source): numbers of good and junk documents
        ("en", "large"): (300, 0),
        ("en", "one"): (0, 1),
        ("en", "two"): (1, 1),
        ("en", "three"): (1, 2),
        ("en", "good"): (1, 0),
        ("en", "third"): (20, 10),
        ("en", "large third"): (200, 100),
        ("xx", "only"): (0, 1),
        (None, None): (2, 1),
    }
    rows = [(text, *group) for group, counts in groups.items() for text, n in zip((good, junk), counts) for _ in range(n)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = Counter((r["lang"], r["source"], r["text"] == good) for r in quality.keep_good(docs).collect())
    assert kept == Counter({(*group, True): n for group, (n, _) in groups.items() if n})


def test_repeats_and_repeated_lines_decide(spark):
    # Made-up documents of one source that hardly repeats anything.
    words = [f"w{k:04d}" for k in range(100)]
    rows = [words[k : k + 10] for k in range(0, 100, 10)]
    texts = {
        "good": " ".join(words),
        "some repeats": " ".join(words + words[:14]),
        "many repeats": " ".join(words + words[:27]),
        "repeated lines": "\n".join(" ".join(row) + "\nmore" for row in rows),
    }
    docs = [texts["good"]] * 30 + [texts[name] for name in list(texts)[1:]]
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("a")})
    judged = quality.quality_verdicts(docs).where("doc_id >= 30").orderBy("doc_id").collect()
    assert [(r["base_failed"], r["kept"]) for r in judged] == [(False, True), (False, False), (False, False)]


def test_held_out_languages(spark, data_dir, odd, empty):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("n_chars > 100")
    model = language.train(docs.where("doc_id % 5 != 0"), sample_docs=200)
    found = language.identify(docs.where("doc_id % 5 = 0"), model).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.99
    for row in language.identify(odd.where("text is null").unionByName(odd.limit(1).withColumn("text", F.lit("12 .. "))), model).collect():
        assert (row["lang_pred"], row["score"]) == ("und", 0.0)
    assert language.train(empty) is None
    assert language.identify(odd.limit(1), None).first()["lang_pred"] == "und"


def test_tiling_marks_longest_runs_first():
    # Ten item words whose halves changed places in the document.
    item, doc = list("abcdefghijkl"), list("ghijkl--abcdef")
    pairs = [(i, d) for i in range(8) for d in range(10) if item[i : i + 5] == doc[d : d + 5]]
    assert decontamination.tiles(*zip(*pairs)) == [(0, 8, 6), (6, 0, 6)]


def test_benchmark_passages_are_found_in_any_order(spark, empty):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    item, noise = [word() for _ in range(30)], [word() for _ in range(60)]
    texts = [
        " ".join(noise[:20] + item + noise[20:]),
        ", ".join(noise[:9] + [x.upper() for x in item[15:]] + noise[9:] + item[:15]),
        " ".join(noise + item[:10]),
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("text_key", F.lit(1))
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.contaminated(docs, tests).collect()
    assert {(r["doc_id"], r["item_id"], r["covered_words"]) for r in found} == {(0, 7, 30), (1, 7, 30)}
    assert {r["doc_id"] for r in decontamination.without_contaminated(docs, tests).collect()} == {2, 3, 4}
    assert decontamination.contaminated(empty, tests).count() == 0


def test_url_rules(spark):
    urls = [None, "", "ftp//x", "http://A.Example.ORG/es/1", "http://org", "http://x.org/?q", "a://b://c.com/de/", "http://x.com/de/1#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    rows = [tuple(r) for r in url_filter.url_verdicts(pages).orderBy("page_id").collect()]
    assert [r[1:4] for r in rows] == [
        *[("", "", None)] * 3,
        ("a.example.org", "/es/1", "example.org/es/"),
        ("org", "", None),
        ("x.org", "/", "org/"),
        ("b:", "//c.com/de/", None),
        ("x.com", "/de/1", "com/de/"),
    ]
    assert [r[4] for r in rows if r[3]] == ["block", "allow", "block"]
    assert url_filter.url_verdicts(pages.where("false")).count() == 0


def test_templates_of_blocked_pages_are_rejected(spark):
    # Made-up site: pages under /ads/ are mostly blocked by a rule, the others allowed.
    urls = [f"http://x.site/ads/{'b' if k % 20 else 'c'}{k}/" for k in range(400)] + [f"http://x.site/news/a{k}/" for k in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = (url_filter.Rule("block", "site", "/ads/b"), url_filter.Rule("allow", "site", "/news/a1"))
    judged = url_filter.url_verdicts(pages, rules).where("rule is null").groupBy(F.substring("path", 1, 5), "verdict").count()
    assert {tuple(r)[:2] for r in judged.collect()} == {("/ads/", "block"), ("/news", "allow")}


def test_unlabelled_templates_do_not_follow_blocked_siblings(spark):
    # Made-up sites: on the first, only /de/ pages are decided by a rule, and it blocks them.
    urls = [f"http://a.com/{lang}/{k}" for lang in ("de", "en", "es") for k in range(60)] + [f"http://b.org/{k}" for k in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.url_verdicts(pages).where("host = 'a.com'").groupBy(F.substring("path", 1, 4), "verdict").count()
    assert {tuple(r) for r in judged.collect()} == {("/de/", "block", 60), ("/en/", "allow", 60), ("/es/", "allow", 60)}


def test_repeated_strings_equal_a_full_count(spark, empty):
    rng, size = random.Random(5), repeats.LENGTH
    some = lambda n: "".join(rng.choices("abcd\xe9 ", k=n))
    passages = [some(rng.choice([300, 390, 400, 420, 900])) for _ in range(10)]
    texts = [some(rng.randint(0, 300)) + rng.choice(passages) + rng.choice(["", "x"]) + rng.choice(passages) for _ in range(80)]
    texts += ["", "a" * 1000, "ab" * 300, None, some(3000) * 2, texts[0], texts[0][:700], texts[1][1:]]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[3]), (3, texts[3])], "doc_id long, text string")
    data = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    counts = Counter(x[i : i + size] for _, x in data for i in range(len(x) - size + 1))
    expected = Counter()
    for doc_id, x in data:
        gone = {k for i in range(len(x) - size + 1) if counts[x[i : i + size]] > 1 for k in range(i, i + size)}
        spans = sum(k - 1 not in gone for k in gone)
        expected[doc_id, len(x), len(gone), spans, bytes(b for k, b in enumerate(x) if k not in gone)] += 1
    found = Counter(
        (r["doc_id"], r["n_bytes"], sum(s["end"] - s["start"] for s in r["removed"]), len(r["removed"]), bytes(r["kept"]))
        for r in repeats.without_repeats(docs.withColumn("doc", F.lit(1))).collect()
    )
    assert found == expected
    assert repeats.without_repeats(empty).count() == 0


def test_near_duplicates_equal_all_pairs(spark, odd, empty):
    rng = random.Random(4)
    base = [str(rng.random()) for _ in range(150)]
    # More near copies than one block holds, each with a word of its own.
    copies = [(10_000 + k, " ".join(base[: k % 150] + [f"w{k}"] + base[k % 150 + 1 :])) for k in range(300)]
    docs = odd.select("doc_id", "text").unionByName(spark.createDataFrame(copies, "doc_id long, text string"))
    docs = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    sets = {}
    for doc_id, text in docs.collect():
        words = words_of(text)
        if words:
            sets.setdefault(frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))), []).append(doc_id)
    own = list(sets)
    links = {k: set() for k in range(len(own))}
    for a in range(len(own)):
        for b in range(a):
            if 5 * min(len(own[a]), len(own[b])) >= 4 * max(len(own[a]), len(own[b])):
                common = len(own[a] & own[b])
                if 5 * common >= 4 * (len(own[a]) + len(own[b]) - common):
                    links[a].add(b)
                    links[b].add(a)
    expected = {}
    for k in links:
        seen, todo = {k}, [k]
        while todo:
            todo += (new := links[todo.pop()] - seen)
            seen |= new
        for doc_id in sets[own[k]]:
            expected[doc_id] = (min(min(sets[own[x]]) for x in seen), len(links[k]), len(sets[own[k]]))
    found = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates.near_duplicates(docs).collect()}
    assert {k: v for k, v in found.items() if k in expected} == expected
    assert all(found[k] == (k, 0, 1) for k in found.keys() - expected.keys())
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_copies_of_two_texts_with_one_id(spark):
    a, b, c = (" ".join(f"{name}{k}" for k in range(100)) for name in "abc")
    texts = [(1, a), (1, b), (2, a + " x"), (3, b + " x"), (5, a + " y"), (5, c), (6, c + " x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = Counter(tuple(r) for r in near_duplicates.near_duplicates(docs).collect())
    assert found == Counter([(1, 1, 2, 1), (1, 1, 1, 1), (2, 1, 2, 1), (3, 1, 1, 1), (5, 1, 2, 1), (5, 5, 1, 1), (6, 5, 1, 1)])
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted(map(tuple, kept)) == [(1, a), (1, b), (5, a + " y"), (5, c)]


def test_repeated_lines(spark, odd, empty):
    line = "one two three four five six seven eight nine ten eleven"
    texts = [
        (1, line + "\nshort one"),
        (2, "own words here\n" + line.replace("seven", "7") + "\nshort one"),
        (3, "  " + line.replace(" ", "\t")),
        (4, "kept text stays\n" + line + " twelve\n" + line.replace("two ", "")),
        (5, line.replace("two", "2").replace("nine", "9")),
        (6, None),
        (7, ""),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("line", F.lit(1))
    kept = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs).collect()}
    assert kept == {1: texts[0][1], 2: "own words here\nshort one", 4: "kept text stays", 5: texts[4][1], 6: None, 7: ""}
    assert line_dedup.without_repeated_lines(odd).columns == [*odd.columns, "n_removed"]
    assert line_dedup.without_repeated_lines(empty).count() == 0
