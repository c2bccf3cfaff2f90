"""Judging, replacing and formatting texts; all texts, names and secrets here are made up."""

import re
import time

import numpy as np
from pyspark.sql import functions as F

from roadveil.llm import chat, quality, surrogates, toxicity, urls


def test_quality_rejects_symbols_and_keeps_prose(spark):
    good = [f"The {w} house stands near the old river and {w} people walk there every day in June {i}" for i, w in enumerate(["red", "blue", "green", "tall"] * 30)]
    bad = [f"{w}### " * 3 + "walk$$$ near%%% the&&& old*** river### and%%% stay$$$ there&&& now***" for w in ["red", "blue", "green", "tall"] * 5]
    texts = [*good, *bad, None, "", "word " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.where(f"doc_id < {len(good) + len(bad)}").select("doc_id", F.when(F.col("doc_id") < len(good), 1).otherwise(0).alias("quality"))
    got = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    assert all(got[i].kept for i in range(len(good)))
    assert not any(got[i].kept for i in range(len(good), len(texts)))
    assert quality.judge_quality(docs, labels.limit(0)).where("kept").count() == len(good) + len(bad)


def test_quality_rejects_repeated_lines_and_stutter(spark):
    # All texts are made up for this test.
    rng = np.random.default_rng(3)
    words = ["river", "stone", "apple", "window", "garden", "letter", "house", "street", "walked", "slowly", "under", "bright"]
    good = [". ".join(" ".join(rng.choice(words, 9)).capitalize() for _ in range(4)) for _ in range(300)]
    signs = [" ### ".join(rng.choice(words, 12)) for _ in range(20)]
    lines = ["\n".join(rng.choice(["Read more", "Log in", "Next page", "Sign up", "Go back", "Share this"], 14)) for _ in range(5)]
    stutter = [" ".join(w for w in rng.choice(words, 12, replace=False) for _ in range(3)) for _ in range(5)]
    texts = [*good, *signs, *lines, *stutter]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.where(f"doc_id < {len(good) + len(signs)}").select("doc_id", (F.col("doc_id") < len(good)).cast("int").alias("quality"))
    got = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    assert sum(got[i].kept for i in range(len(good))) >= 0.99 * len(good)
    assert not any(got[i].kept for i in range(len(good), len(texts)))
    assert not any(got[i].base_failed for i in range(len(texts) - len(stutter), len(texts)))


def test_one_extreme_document_hides_no_other(spark):
    # All texts are made up for this test.
    rng = np.random.default_rng(5)
    words = ["river", "stone", "apple", "window", "garden", "letter", "house", "street", "walked", "slowly", "under", "bright"]
    good = [". ".join(" ".join(rng.choice(words, 9)).capitalize() for _ in range(4)) for _ in range(300)]
    signs = [" ### ".join(rng.choice(words, 12)) for _ in range(20)]
    long_words = [" ".join("".join(rng.choice(list("aeioulnrst"), n)) for _ in range(40)) for n in (20, 40, 100, 400)]
    texts = [*good, *signs, *long_words, "x" * 1_200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.where(f"doc_id < {len(good) + len(signs)}").select("doc_id", (F.col("doc_id") < len(good)).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality.judge_quality(docs, labels).where("kept").collect()}
    assert len(kept) >= 0.99 * len(good) and max(kept) < len(good)
    assert quality.judge_quality(docs.limit(0), labels).isEmpty()


def test_rejection_score_counts_all_labelled_rows(spark, monkeypatch):
    # The texts are made up for this test.
    seen = []
    monkeypatch.setattr(quality, "calibrate", lambda at, good, bad, spare: seen.append((good.sum(), bad.sum())) or float("inf"))
    texts = [f"river {i} stone apple window garden letter house street bridge meadow" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    quality.judge_quality(docs, docs.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality")), sample_rows=50)
    assert seen == [(300, 100)]


def test_toxicity_learns_marked_words(spark):
    words = np.random.default_rng(1).choice(["river", "stone", "apple", "window", "garden", "letter"], (200, 30))
    texts = [" ".join(w) + (" you zorgle" if i % 4 == 0 else "") for i, w in enumerate(words)]
    docs = spark.createDataFrame([*enumerate(texts), (999, None)], "doc_id long, text string")
    labels = docs.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    got = {r.doc_id: r.score for r in toxicity.toxicity(docs, toxicity.learn(docs, labels)).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(200))
    assert 0 <= got[999] < 0.3


def test_surrogates_hide_values_and_keep_them_apart(spark):
    texts = ["Mail a.b@x.org or +1 (743) 555-3824, again a.b@x.org", "10.0.0.1 4785380592391139 password=b7db7aa4a5fcc783", "Mrs Anna Smith", "plain $1 \\ text", "", None]
    got = [r.text for r in surrogates.replace_private_data(spark.createDataFrame([(t, 1) for t in texts], "text string, found int"), "key").collect()]
    for value in ("a.b@x.org", "743", "3824", "10.0.0.1", "4785380592391139", "b7db7aa4", "Anna", "Smith"):
        assert not any(value in (t or "") for t in got)
    assert got[3:] == texts[3:]
    first, again = got[0].split(" ")[1], got[0].split(" ")[-1]
    assert first == again
    people = spark.range(60).selectExpr("concat('u', id, '@x.org') as text")
    short = surrogates.replace_private_data(people, "key", shorten=lambda s: F.substring(s, 1, 2)).collect()
    assert len({r.text for r in short}) == 60


def test_private_values_are_found_in_their_usual_forms(spark):
    # All values are made up for this test.
    forms = {
        "call 212-555-0147 now": "call # now", "call 1 212 555 0147.": "call #.", "call 030 1234567, please": "call #, please",
        '{"password": "hunter2hunter2", "n": 1}': '{"password": "#", "n": 1}', "password: p@ssw0rd!23.": "password: #.", "'api_key': 'two words'": "'api_key': '#'",
        "/in?token=abcd.efgh1&page=2": "/in?token=#&page=2", "from fe80::1ff:fe23:4567:890a to": "from # to", "at 2a02:0c98:85a3:0000:0000:8a2e:0370:7334.": "at #.", "[::ffff:10.1.2.3]:80": "[#]:80",
        "ask Dr. Gregory today": "ask Dr. # today", "ask Prof. Dr. Müller-Lüdenscheidt": "ask Prof. Dr. #", "Mr McDonald's house": "Mr #'s house",
        "Mrs O'Brien-Smith left": "Mrs # left", "Herr von Neumann spricht": "Herr # spricht", "Mr John F. Kennedy Was": "Mr # Was",
    }
    plain = ["at 12:34:56 on 2024-01-15", "std::add and Face::add", "version 1.2.3", "the token was lost", "Is it 100 200 300?"]
    got = [r.text for r in surrogates.replace_private_data(spark.createDataFrame([(t,) for t in [*forms, *plain]], "text string"), "key").collect()]
    for (text, kept), new in zip(forms.items(), got, strict=False):
        before, after = kept.split("#")
        hidden = text[len(before) : len(text) - len(after)]
        assert new.startswith(before) and new.endswith(after), (text, new)
        assert not any(w in new[len(before) : len(new) - len(after)] for w in re.findall(r"\w{4,}", hidden)), (text, new)
    assert got[len(forms) :] == plain


def test_long_names_and_secrets_are_hidden_whole(spark):
    # All names and secrets are made up for this test.
    texts = ["Señor Juan Carlos Pedro Antonio Fernandez Lopez left", f'password = "{"open sesame " * 40}"!', "Dr. Παπαδόπουλος ήρθε"]
    name, secret, greek = (r.text for r in surrogates.replace_private_data(spark.createDataFrame([(t,) for t in texts], "text string"), "key").collect())
    assert not re.search("Juan|Carlos|Pedro|Antonio|Fernandez|Lopez", name) and name.endswith(" left")
    assert "sesame" not in secret and secret.endswith('"!')
    assert re.fullmatch(r"Dr\. [Α-Ωα-ω]+ ήρθε", greek) and "Παπαδ" not in greek


def test_long_lines_of_signs_are_read_once(spark):
    """Half a million equal signs take seconds; reading them anew from each sign would take hours."""
    lines = [c * 500_000 for c in "-.:_+%7"]
    start = time.monotonic()
    got = surrogates.replace_private_data(spark.createDataFrame([(t,) for t in lines], "text string"), "key").collect()
    assert [r.text for r in got] == lines and time.monotonic() - start < 60


def test_all_mentions_of_a_name_have_one_surrogate(spark):
    # All names and secrets are made up for this test.
    texts = [
        "Mr. Smith met Mr Smith. SMITH's dog bit Dr. J. Smith, and J. Smith left Smithfield.",
        "Anna Smith wrote. Mrs Anna Smith and Mrs Smith are one, Anna said.",
        "Anna and Smith are not known here",
        "password=abcd1234efgh and 'token': 'abcd1234efgh'",
        "Mme O'Neil-Roux, O’Neil",
    ]
    got = [r.text for r in surrogates.replace_private_data(spark.createDataFrame([(t,) for t in texts], "text string"), "key").collect()]
    smith, anna = re.match(r"Mr\. (\w+) met", got[0])[1], re.match(r"\w+", got[1])[0]
    initial = re.search(r"Dr\. (\w)\.", got[0])[1]
    assert initial != "J" and smith != "Smith" and anna != "Anna"
    assert got[0] == f"Mr. {smith} met Mr {smith}. {smith.upper()}'s dog bit Dr. {initial}. {smith}, and {initial}. {smith} left Smithfield."
    assert got[1] == f"{anna} {smith} wrote. Mrs {anna} {smith} and Mrs {smith} are one, {anna} said."
    assert got[2] == texts[2]
    secret = re.match(r"password=(\w+) and", got[3])[1]
    assert secret != "abcd1234efgh" and got[3] == f"password={secret} and 'token': '{secret}'"
    first, second, again = re.fullmatch(r"Mme (\w+)-(\w+), (\w+)", got[4]).groups()
    assert first == again != second


def test_many_short_secrets_stay_apart(spark):
    # The secrets are made up for this test.
    docs = spark.range(40_000).selectExpr("""concat('token="', lpad(conv(id, 10, 36), 4, '0'), '"') as text""")
    assert surrogates.replace_private_data(docs, "key").distinct().count() == 40_000


def test_urls():
    vocabulary = urls.Vocabulary()
    assert vocabulary.rejects("http://Casino-x.com/") and vocabulary.rejects("http://free-bets.com")
    assert not vocabulary.rejects("http://casinos.com/free/free") and not vocabulary.rejects("")
    assert urls.split_url("HTTP://A.Com/en/x?q#f") == ("a.com", "/en/x") and urls.split_url("a.com/x") == urls.split_url(None) == ("", "")


def test_url_verdicts_by_plain_rules(spark):
    """Made-up addresses, with odd ones, repeated ones and a vocabulary of their own."""
    allow, block = ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"]
    hosts = ["a.com", "EXAMPLE.com", "www.example.com", "m.example.com", "x.net", "net", "badexample.com", "b.org", "casino-x.org", "odd-gift.org"]
    addresses = [f"https://{h}{p}" for h in hosts for p in ("", "/", "/en", "/en/a?b", "/es/", "/fr/x#y", "?/en/", "/zebra/odd")]
    addresses += [None, "", "no address", "://", "https://a.com/en/", "https://a.com/en/"]

    def plain(url, rejects):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.lower()
        fits = [r for r in [*allow, *block] if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        return host, path, rule, "block" if rule in block or (rule is None and rejects(url or "")) else "allow"

    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string").selectExpr("*", "'x' as host", "1 as rule")
    own = spark.createDataFrame([("Zebra", 1), ("odd", 1), ("odd", None), ("gift", 1), ("", 2), (None, 2)], "term string, weight int")
    word = lambda w, url: re.search(rf"(?<![a-z0-9]){w}(?![a-z0-9])", url.lower()) is not None
    for terms, rejects in ((None, lambda u: word("casino", u)), (own, lambda u: sum(word(w, u) for w in ("zebra", "odd", "gift")) > 1), (own.limit(0), lambda u: False)):
        got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, allow, block, terms=terms).collect()}
        assert got == {i: plain(u, rejects) for i, u in enumerate(addresses)}
    assert urls.judge_urls(pages.limit(0), allow, block).isEmpty()


def test_conversations_come_back(spark):
    rows = [(1, 2, "user", "</s>[INST] <\\s> ok"), (1, 1, "user", None), (1, 3, "assistant", "<|im_end|>\n<"), (1, 4, "tool a\n", "["), (None, None, None, "x")]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).withColumn("text", chat.training_text(F.col("segments")))
    got = {r.conv_id: r for r in out.withColumn("turns", chat.read_turns(F.col("text"))).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", ""), ("user", "</s>[INST] <\\s> ok"), ("assistant", "<|im_end|>\n<"), ("tool a\n", "[")]
    assert [s.text for s in got[1].segments if s.loss] == ["<\\|im_end|>\n<"]
    assert [tuple(t) for t in got[None].turns] == [("", "x")]
