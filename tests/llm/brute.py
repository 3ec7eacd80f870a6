"""Plain one-document-at-a-time versions of the corpus operators."""

import hashlib
import re
import zlib

import numpy as np
import xxhash

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def encode(tokenizer, text, end):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def components(edges):
    """Smallest node that each node reaches."""
    lowest = {}

    def root(x):
        while lowest.setdefault(x, x) != x:
            x = lowest[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        lowest[b] = a
    return {x: root(x) for x in list(lowest)}


def secret_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def secrets(text):
    spans = secret_spans(text)
    joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    kinds = [kind for *_, kind in spans]
    return (*map(kinds.count, ("assign", "access", "hex")), hashlib.sha256(joined.encode()).hexdigest())


def fingerprint(text, shingle=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen, repeated = {}, set()
    for i, window in enumerate(windows):
        seen.setdefault(window, []).append(i)
    for places in seen.values():
        if len(places) > 1:
            repeated.update(i + k for i in places for k in range(3))
    duplicates = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)


def url_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def url_rule(host, path, rules):
    fits = [(len(h + p), v == "allow", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, None)


def plain_tiles(document, item, least):
    """Greedy string tiling by trying every pair of places."""
    taken = [False] * len(document), [False] * len(item)
    covered = 0
    while True:
        best = (0, 0, 0)
        for d in range(len(document)):
            for i in range(len(item)):
                k = 0
                while (
                    d + k < len(document) and i + k < len(item) and document[d + k] == item[i + k]
                    and not taken[0][d + k] and not taken[1][i + k]
                ):
                    k += 1
                best = max(best, (k, -d, -i))
        k, d, i = best[0], -best[1], -best[2]
        if k < least:
            return covered
        taken[0][d : d + k] = taken[1][i : i + k] = [True] * k
        covered += k


def without_shared_lines(docs, sites):
    """Text of each of ``(doc_id, site, text)`` without lines on so many sites, but where the smallest id has them."""
    holders = {}
    for doc_id, site, text in docs:
        for line in (text or "").split("\n"):
            seen, first = holders.setdefault(line.strip(" "), (set(), set()))
            seen.update([site] if site is not None else [])
            first.update([doc_id] if doc_id is not None else [])

    def stays(doc_id, line):
        seen, ids = holders[line.strip(" ")]
        return not re.search(r"[^\x20\x09-\x0D]", line) or len(seen) < sites or doc_id == min(ids, default=None)

    return [(i, None if text is None else "\n".join(line for line in text.split("\n") if stays(i, line))) for i, _, text in docs]
