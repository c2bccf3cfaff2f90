"""Page addresses judged by host rules and by a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that reject an address alone: adult pages, gambling, medicine by mail, fraud and stolen copies.
STRICT = (
    "adult", "blowjob", "camgirl", "camgirls", "cumshot", "escort", "escorts", "fetish", "hentai", "milf", "nudes", "onlyfans", "porn", "porno",
    "pornography", "sex", "sexcam", "sexy", "shemale", "xxx",
    "baccarat", "blackjack", "casino", "jackpot", "roulette", "sportsbook",
    "cialis", "levitra", "tramadol", "viagra", "xanax",
    "keygen", "malware", "phishing", "spam", "spyware", "warez",
)
#: Terms of which two different ones reject an address.
SOFT = (
    "babe", "babes", "dating", "hardcore", "hookup", "nude", "singles", "webcam",
    "bet", "bets", "betting", "bingo", "lottery", "lotto", "odds", "poker", "slots", "spin", "wager",
    "cheap", "cheapest", "diet", "pharmacy", "pill", "pills", "prescription", "supplements", "weightloss",
    "bonus", "cash", "clickbait", "coupon", "coupons", "deals", "discount", "earn", "free", "freebies", "giveaway", "loan", "loans",
    "payday", "prize", "prizes", "promo", "win", "winner", "winners", "winning",
    "ads", "adserver", "adtrack", "affiliate", "banner", "banners", "click", "clicks", "farm", "popup", "track", "tracker", "tracking",
    "crack", "cracked", "hack", "hacks", "torrent", "torrents",
)
SOFT_WEIGHT, REJECTED = 1, 2
#: Every task holds the whole vocabulary, so it may have this many terms.
MOST_TERMS = 1_000_000


def read_terms(terms: DataFrame) -> dict[str, int]:
    """The vocabulary of a table ``terms (term, weight)``; a repeated term counts with its largest weight, rows with a null or an empty term not at all."""
    rows = terms.where("term != '' and weight is not null").groupBy(F.lower("term").alias("term")).agg(F.max("weight").alias("weight")).limit(MOST_TERMS + 1).collect()
    if len(rows) > MOST_TERMS:
        raise ValueError(f"a vocabulary may have {MOST_TERMS} terms at most")
    return {r.term: r.weight for r in rows}


class Vocabulary:
    """Finds all terms of an address in one pass; a term counts where no letter or digit adjoins it."""

    def __init__(self, terms: Mapping[str, int] | None = None):
        if terms is None:
            terms = dict.fromkeys(SOFT, SOFT_WEIGHT) | dict.fromkeys(STRICT, REJECTED)
        self.terms = ahocorasick.Automaton()
        for term, weight in terms.items():
            self.terms.add_word(term, (term, weight))
        self.terms.make_automaton()

    def rejects(self, url: str) -> bool:
        url = url.lower()
        found: dict[str, int] = {}
        if not len(self.terms):
            return False
        for end, (term, weight) in self.terms.iter(url):
            start = end - len(term)
            if not (start >= 0 and url[start].isalnum()) and not url[end + 1 : end + 2].isalnum():
                found[term] = weight
        return sum(found.values()) >= REJECTED


def split_url(url: str | None) -> tuple[str, str]:
    """``(host, path)``: the host with A-Z lower-cased, the path without query and fragment."""
    _, mark, rest = (url or "").partition("://")
    cut = lambda text, ends: min((i for c in ends if (i := text.find(c)) >= 0), default=len(text))
    at = cut(rest, "/?#")
    path = rest[at:]
    return rest[:at].encode().lower().decode(), path[: cut(path, "?#")] if mark else ""


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], id_col: str = "page_id", url_col: str = "url", terms: DataFrame | None = None) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row, repeated ones included.

    A rule is a host, then a path.  It fits the host and all its subdomains
    where the address's path starts with the rule's; the longest one that fits
    decides.  Where none fits, the vocabulary does.  A null address and one
    without ``://`` have an empty host and path, and are allowed unless their
    text holds rejected terms.  The table ``terms (term, weight)`` replaces the
    built-in vocabulary: different terms whose weights add up to 2 reject an
    address.
    """
    weights = None if terms is None else read_terms(terms)
    rules = {tuple(r.partition("/")[::2]): (r, verdict) for verdict, some in (("allow", allow), ("block", block)) for r in some}
    paths = sorted({"/" + path for _, path in rules}, key=len, reverse=True)
    kind = pages.schema[id_col].dataType.simpleString()

    def judged(vocabulary: Vocabulary, url: str | None) -> tuple[str, str, str | None, str]:
        host, path = split_url(url)
        labels = host.split(".")
        fitting = [rules[key] for i in range(len(labels)) for p in paths if path.startswith(p) and (key := (".".join(labels[i:]), p[1:])) in rules]
        rule, verdict = max(fitting, key=lambda r: len(r[0]), default=(None, None))
        return host, path, rule, verdict or ("block" if vocabulary.rejects(url or "") else "allow")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(weights)
        for batch in batches:
            out = [judged(vocabulary, url) for url in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in out], pa.string()) for i in range(4))], [id_col, "host", "path", "rule", "verdict"])

    return pages.select(id_col, url_col).mapInArrow(rows, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
