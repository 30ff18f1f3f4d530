"""Brute-force Python versions of the fuzzy matching jobs, for checking the Spark jobs on small tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from feedsmith.functions.similarity import score_of
from feedsmith.functions.text import WHITESPACE


def normalize(name):
    if name is None:
        return None
    out, space = [], False
    for ch in name.lower():
        if ch in WHITESPACE:
            space = True
        else:
            if space and out:
                out.append(" ")
            out.append(ch)
            space = False
    text = "".join(out)
    return text or None


def company_pairs(listing_names, companies, threshold=85):
    """{(name_norm, company_id): score} for all qualifying pairs."""
    names = {normalize(n) for n in listing_names} - {None}
    result = {}
    for cid, cname in companies:
        b = normalize(cname)
        if b is None:
            continue
        for a in names:
            s = score_of(a, b)
            if s >= threshold:
                result[(a, cid)] = s
    return result


def closest(listing_names, companies, threshold=85):
    """{name_norm: (company_id, matched_name, score) or (None, None, None)}."""
    pairs = company_pairs(listing_names, companies, threshold)
    stored = {cid: cname for cid, cname in companies}
    best = {}
    for (a, cid), s in pairs.items():
        cur = best.get(a)
        if cur is None or (-s, cid) < (-cur[2], cur[0]):
            best[a] = (cid, stored[cid], s)
    names = {normalize(n) for n in listing_names} - {None}
    return {a: best.get(a, (None, None, None)) for a in names}


def clusters(companies, threshold=90):
    """{company_id: (cluster_id, cluster_size)} by union-find over all linked pairs."""
    parent = {cid: cid for cid, _ in companies}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    normalized = [(cid, normalize(n)) for cid, n in companies]
    for i, (ci, a) in enumerate(normalized):
        if a is None:
            continue
        for cj, b in normalized[i + 1:]:
            if b is not None and score_of(a, b) >= threshold:
                ri, rj = find(ci), find(cj)
                if ri != rj:
                    parent[max(ri, rj)] = min(ri, rj)
    groups = defaultdict(list)
    for cid, _ in companies:
        groups[find(cid)].append(cid)
    out = {}
    for members in groups.values():
        for cid in members:
            out[cid] = (min(members), len(members))
    return out


def unmatchable(listing_names, companies, threshold=85):
    pairs = company_pairs(listing_names, companies, threshold)
    matched = {a for a, _ in pairs}
    counts, spellings = Counter(), defaultdict(set)
    for n in listing_names:
        a = normalize(n)
        if a is not None:
            counts[a] += 1
            spellings[a].add(n)
    return {a: (counts[a], tuple(sorted(spellings[a]))) for a in counts if a not in matched}
