"""Plain-Python versions of the archive jobs, written straight from their rules, to
check the Spark jobs against on small tables."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import pyarrow.parquet as pq

from gleaner.functions import html as H

ORIGIN = "https://jobs.example.test"


def load(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def chosen(pages):
    best = {}
    for r in pages:
        if r["html"] is None:
            continue
        key = (r["crawl_id"], r["page_start"])
        cur = best.get(key)
        if (cur is None or r["fetched_at"] > cur["fetched_at"]
                or (r["fetched_at"] == cur["fetched_at"] and r["html"] < cur["html"])):
            best[key] = r
    return best


def cards(pages):
    out = []
    for (crawl_id, page_start), r in chosen(pages).items():
        error, found = H.extract_cards(r["html"])
        if error:
            out.append((crawl_id, page_start, None, None, None, None, None, error))
        for pos, title, company, location, href, err in found:
            out.append((crawl_id, page_start, pos, title, company, location, href, err))
    return out


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def listings(pages):
    """crawl_extract_listings rows as dicts, plus search_id and fetched_at."""
    fetch = chosen(pages)
    groups = {}
    out = []
    for crawl_id, page_start, pos, title, company, location, href, err in cards(pages):
        page = fetch[(crawl_id, page_start)]
        base = {"crawl_id": crawl_id, "page_start": page_start, "search_id": page["search_id"],
                "fetched_at": page["fetched_at"]}
        if err:
            out.append({**base, "card_pos": pos, "JobTitle": None, "Company": None,
                        "Location": None, "Url": None, "FingerPrint": None, "error": err})
            continue
        job_title = title[3:] if title.startswith("new") else title
        url = ORIGIN + href
        fp = sha(job_title + company + location + url)
        key = (crawl_id, page_start, fp)
        if key not in groups:
            groups[key] = {**base, "card_pos": pos, "FingerPrint": fp, "error": None}
        groups[key].update({"JobTitle": job_title, "Company": company, "Location": location,
                            "Url": url, "_last": pos})
    for g in groups.values():
        g.pop("_last")
        out.append(g)
    return out


def cutoff(pages):
    rows = listings(pages)
    fetch = chosen(pages)
    page_keys = {(r["crawl_id"], r["page_start"]) for r in pages}
    no_container = {(r["crawl_id"], r["page_start"]) for r in rows if r["error"] == "no_container"}
    broken = {k for k in page_keys if k not in fetch or k in no_container}
    fps = defaultdict(set)
    for r in rows:
        if r["error"] is None:
            fps[(r["crawl_id"], r["page_start"])].add(r["FingerPrint"])
    out = {}
    for crawl_id in {k[0] for k in page_keys}:
        starts = sorted(p for c, p in page_keys if c == crawl_id)
        seen = set()
        n_new = {}
        for p in starts:
            page_fps = fps.get((crawl_id, p), set())
            n_new[p] = 0 if (crawl_id, p) in broken else len(page_fps - seen)
            seen |= page_fps
        stops = [p for p in starts if (crawl_id, p) in broken or n_new[p] == 0]
        stop = stops[0] if stops else None
        for p in starts:
            keep = (stop is None or p < stop or (p == stop and (crawl_id, p) not in broken))
            out[(crawl_id, p)] = (n_new[p], keep, (crawl_id, p) in broken)
    return out


def crawl_summary(pages):
    rows = listings(pages)
    cut = cutoff(pages)
    crawls = defaultdict(list)
    for r in pages:
        crawls[r["crawl_id"]].append(r)
    info = {c: (min(r["search_id"] for r in rs), min(r["fetched_at"] for r in rs))
            for c, rs in crawls.items()}
    fps = defaultdict(set)
    for r in rows:
        if r["error"] is None:
            fps[r["crawl_id"]].add(r["FingerPrint"])
    out = []
    for c, (search_id, started) in info.items():
        earlier = [d for d, (s, t) in info.items() if s == search_id and (t, d) < (started, c)]
        seen_before = set().union(*[fps[d] for d in earlier]) if earlier else set()
        page_states = [v for k, v in cut.items() if k[0] == c]
        out.append((c, search_id, started, len({r["page_start"] for r in crawls[c]}),
                    sum(1 for v in page_states if v[1]), sum(1 for v in page_states if v[2]),
                    len(fps[c]), len(fps[c] - seen_before)))
    return out


def sightings(pages):
    by_fp = defaultdict(list)
    for r in listings(pages):
        if r["error"] is None:
            by_fp[r["FingerPrint"]].append(r)
    out = []
    for fp, rs in by_fp.items():
        first = min(r["fetched_at"] for r in rs)
        out.append((fp, first, max(r["fetched_at"] for r in rs), len({r["crawl_id"] for r in rs}),
                    len({(r["crawl_id"], r["page_start"]) for r in rs}),
                    min(r["crawl_id"] for r in rs if r["fetched_at"] == first)))
    return out


def overlap(pages):
    fps = defaultdict(set)
    for r in listings(pages):
        if r["error"] is None:
            fps[r["crawl_id"]].add(r["FingerPrint"])
    starts = {}
    for r in pages:
        c = r["crawl_id"]
        s, t = starts.get(c, (r["search_id"], r["fetched_at"]))
        starts[c] = (min(s, r["search_id"]), min(t, r["fetched_at"]))
    out = []
    for c, (s, t) in starts.items():
        earlier = sorted((tt, d) for d, (ss, tt) in starts.items() if ss == s and (tt, d) < (t, c))
        if not earlier:
            continue
        prev = earlier[-1][1]
        shared = len(fps[c] & fps[prev])
        union = len(fps[c] | fps[prev])
        out.append((c, prev, shared, 0.0 if union == 0 else shared / union))
    return out


def sponsored(pages, min_share=0.5, min_pages=4):
    rows = listings(pages)
    fetch = chosen(pages)
    no_container = {(r["crawl_id"], r["page_start"]) for r in rows if r["error"] == "no_container"}
    readable = defaultdict(int)
    for k in fetch:
        if k not in no_container:
            readable[k[0]] += 1
    shown = defaultdict(set)
    for r in rows:
        if r["error"] is None:
            shown[(r["crawl_id"], r["FingerPrint"])].add(r["page_start"])
    flagged = defaultdict(list)
    for (c, fp), ps in shown.items():
        if readable[c] >= min_pages and len(ps) / readable[c] >= min_share:
            flagged[fp].append(len(ps) / readable[c])
    return [(fp, len(v), max(v)) for fp, v in flagged.items()]


def per_search(pages, searches):
    by_search = defaultdict(set)
    for r in listings(pages):
        if r["error"] is None:
            by_search[r["search_id"]].add(r["FingerPrint"])
    out = []
    for s in searches:
        mine = by_search.get(s["search_id"], set())
        others = set().union(*[v for k, v in by_search.items() if k != s["search_id"]])
        out.append((s["search_id"], s["query"], len(mine), len(mine - others)))
    return out


def broken_fetches(pages):
    out = set()
    for r in pages:
        if r["html"] is None:
            reason = "no_response"
        elif r["http_status"] != 200:
            reason = "status"
        elif H.find_results_list(H.parse(r["html"])) is None:
            reason = "no_container"
        else:
            continue
        out.add((r["crawl_id"], r["page_start"], r["fetched_at"], r["http_status"], reason))
    return list(out)


def export_lines(pages):
    cut = cutoff(pages)
    rows = [r for r in listings(pages) if r["error"] is None
            and cut[(r["crawl_id"], r["page_start"])][1]]
    by_page = defaultdict(list)
    for r in rows:
        by_page[(r["crawl_id"], r["page_start"])].append(r)
    out = []
    for (c, p), rs in by_page.items():
        for i, r in enumerate(sorted(rs, key=lambda r: r["card_pos"])):
            value = '"' + '","'.join(r[k] for k in ["JobTitle", "Company", "Location", "Url",
                                                   "FingerPrint"]) + '"'
            out.append((c, p, i, value))
    return out


def listing_changes(pages):
    fps = defaultdict(set)
    for r in listings(pages):
        if r["error"] is None:
            fps[r["crawl_id"]].add(r["FingerPrint"])
    out = []
    for c, prev, _, _ in overlap(pages):
        out += [(c, prev, fp, "added") for fp in fps[c] - fps[prev]]
        out += [(c, prev, fp, "dropped") for fp in fps[prev] - fps[c]]
    return out
