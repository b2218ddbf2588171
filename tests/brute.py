"""Plain-Python versions of the extraction rules, written from the rules
themselves and run row by row over small tables, to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq


def rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def utc(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def instant(text):
    """yyyy-MM-ddTHH:mm:ssZ as a naive UTC datetime, else None."""
    if not isinstance(text, str) or len(text) != 20 or not text.endswith("Z") or text[10] != "T":
        return None
    try:
        return dt.datetime.strptime(text[:-1], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def segments(url: str) -> list[str]:
    return [p for p in urlsplit(url).path.split("/")][1:]


def kind(url: str) -> str | None:
    s = segments(url)
    if len(s) == 2 and s[0] == "users":
        return "user"
    if len(s) == 3 and s[0] == "orgs" and s[2] in ("members", "repos"):
        return "org_" + s[2]
    if s == ["licenses"]:
        return "license_index"
    if len(s) == 2 and s[0] == "licenses":
        return "license"
    if len(s) == 3 and s[0] == "repos":
        return "repo"
    if len(s) == 4 and s[0] == "repos" and s[3] in ("commits", "tags", "contributors", "languages"):
        return s[3]
    return None


def decode(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def latest_by(responses, key):
    best = {}
    for r in responses:
        k = key(r)
        if k not in best or (r["fetched_at"], r["page"]) > (best[k]["fetched_at"], best[k]["page"]):
            best[k] = r
    return list(best.values())


def of_kind(responses, name):
    return [r for r in responses if kind(r["url"]) == name]


def array_pages(responses, name):
    out = []
    for r in latest_by(of_kind(responses, name), lambda r: r["url"]):
        body = decode(r["body"])
        if r["status"] == 200 and isinstance(body, list):
            out.append((r, body))
    return out


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _str(v):
    return v if isinstance(v, str) else None


def account_from(body) -> tuple:
    return (
        _int(body.get("id")), _str(body.get("login")), _str(body.get("html_url")), _str(body.get("type")),
        _str(body.get("name")), _str(body.get("blog")), _str(body.get("location")), _str(body.get("email")),
        _int(body.get("public_repos")), _int(body.get("followers")), _int(body.get("following")),
        instant(body.get("created_at")), instant(body.get("updated_at")),
    )


def extract_accounts(responses):
    best = {}
    for r in latest_by(of_kind(responses, "user"), lambda r: r["url"]):
        body = decode(r["body"])
        if r["status"] == 200 and isinstance(body, dict) and body.get("id") is not None and body.get("login") is not None:
            row = account_from(body)
            if row[0] not in best or r["fetched_at"] > best[row[0]][0]:
                best[row[0]] = (r["fetched_at"], row)
    return [v[1] for v in best.values()]


def extract_commits(responses):
    best = {}
    for r, items in array_pages(responses, "commits"):
        for pos, item in enumerate(items):
            if not isinstance(item, dict):
                continue
            author = item.get("author")
            if not isinstance(author, dict) or author.get("id") is None:
                continue
            commit = item.get("commit") if isinstance(item.get("commit"), dict) else {}
            cauthor = commit.get("author") if isinstance(commit.get("author"), dict) else {}
            row = (
                _str(item.get("sha")), instant(cauthor.get("date")), _str(commit.get("message")),
                _int(commit.get("comment_count")), _str(item.get("html_url")), _int(author.get("id")),
                r["repository_id"], _str(author.get("login")),
            )
            key = (row[6], row[0])
            order = (r["fetched_at"], r["page"], pos)
            if key not in best or order > best[key][0]:
                best[key] = (order, row)
    return [v[1] for v in best.values()]


def extract_tags(responses):
    best = {}
    for r, items in array_pages(responses, "tags"):
        for pos, item in enumerate(items):
            if not isinstance(item, dict):
                continue
            commit = item.get("commit") if isinstance(item.get("commit"), dict) else {}
            if item.get("name") is None or commit.get("sha") is None:
                continue
            key = (r["repository_id"], commit["sha"], item["name"])
            order = (r["fetched_at"], r["page"], pos)
            if key not in best or order > best[key][0]:
                best[key] = (order, key + (_str(item.get("zipball_url")),))
    return [v[1] for v in best.values()]


def extract_languages(responses):
    out = set()
    for r in latest_by(of_kind(responses, "languages"), lambda r: r["repository_id"]):
        body = decode(r["body"])
        if r["status"] == 200 and isinstance(body, dict) and r["repository_id"] is not None:
            for language, count in body.items():
                out.add((r["repository_id"], language, count))
    return list(out)


def extract_repositories(responses):
    best = {}
    for r, items in array_pages(responses, "org_repos"):
        for pos, item in enumerate(items):
            if not isinstance(item, dict) or item.get("id") is None:
                continue
            lic = item.get("license")
            key = lic.get("key") if isinstance(lic, dict) else None
            row = (
                item["id"], _str(item.get("name")), _str(item.get("full_name")), _str(item.get("html_url")),
                _str(item.get("description")), instant(item.get("created_at")), instant(item.get("updated_at")),
                instant(item.get("pushed_at")), _str(item.get("homepage")), _int(item.get("size")),
                _int(item.get("stargazers_count")), _int(item.get("watchers_count")), _int(item.get("forks_count")),
                _int(item.get("open_issues_count")), None if key == "other" else key, r["owner_id"],
            )
            order = (r["fetched_at"], r["page"], pos)
            if row[0] not in best or order > best[row[0]][0]:
                best[row[0]] = (order, row)
    return [v[1] for v in best.values()]


def extract_members(responses):
    best = {}
    for r, items in array_pages(responses, "org_members"):
        for pos, item in enumerate(items):
            if isinstance(item, dict) and item.get("id") is not None and item.get("login") is not None:
                key = (r["owner_id"], item["id"])
                order = (r["fetched_at"], r["page"], pos)
                if key not in best or order > best[key][0]:
                    best[key] = (order, key + (item["login"],))
    return [v[1] for v in best.values()]


def extract_contributors(responses):
    best = {}
    for r, items in array_pages(responses, "contributors"):
        for pos, item in enumerate(items):
            if isinstance(item, dict) and item.get("id") is not None:
                key = (r["repository_id"], item["id"])
                order = (r["fetched_at"], r["page"], pos)
                if key not in best or order > best[key][0]:
                    best[key] = (order, key + (_int(item.get("contributions")),))
    return [v[1] for v in best.values()]


def extract_licenses(responses):
    best = {}
    for r in latest_by(of_kind(responses, "license"), lambda r: r["url"]):
        body = decode(r["body"])
        if r["status"] == 200 and isinstance(body, dict) and body.get("key") is not None:
            row = tuple(_str(body.get(c)) for c in ("key", "name", "spdx_id", "html_url", "description", "implementation"))
            if row[0] not in best or r["fetched_at"] > best[row[0]][0]:
                best[row[0]] = (r["fetched_at"], row)
    return [v[1] for v in best.values()]


def extract_license_keys(responses):
    index = of_kind(responses, "license_index")
    if not index:
        return []
    latest = max(index, key=lambda r: r["fetched_at"])
    body = decode(latest["body"])
    if latest["status"] != 200 or not isinstance(body, list):
        return []
    return [(k,) for k in {i.get("key") for i in body if isinstance(i, dict)} if k is not None]


def failed_lookups(responses):
    out = []
    required = {"user": ("id", "login"), "license": ("key",), "repo": ("id",), "languages": ()}
    for name, fields in required.items():
        for r in latest_by(of_kind(responses, name), lambda r: r["url"]):
            body = decode(r["body"])
            ok = r["status"] == 200 and isinstance(body, dict) and all(body.get(f) is not None for f in fields)
            if not ok:
                out.append((r["url"], r["owner_id"], r["repository_id"], r["status"], r["fetched_at"]))
    return out


def account_lookup_found(responses) -> dict[str, bool]:
    """lower(login) -> whether its latest /users/{login} fetch succeeded."""
    best = {}
    for r in of_kind(responses, "user"):
        k = segments(r["url"])[1].lower()
        if k not in best or r["fetched_at"] > best[k]["fetched_at"]:
            best[k] = r
    out = {}
    for k, r in best.items():
        body = decode(r["body"])
        out[k] = bool(r["status"] == 200 and isinstance(body, dict)
                      and body.get("id") is not None and body.get("login") is not None)
    return out


def unknown_authors(responses, accounts):
    stored = {a["id"] for a in accounts if a["id"] is not None}
    found = account_lookup_found(responses)
    latest = {}
    for r, items in array_pages(responses, "commits"):
        for pos, item in enumerate(items):
            if not isinstance(item, dict):
                continue
            author = item.get("author")
            if not isinstance(author, dict) or author.get("id") is None:
                continue
            order = (r["fetched_at"], r["page"], pos)
            if author["id"] not in latest or order > latest[author["id"]][0]:
                latest[author["id"]] = (order, author.get("login"))
    out = []
    for author_id, (_, login) in latest.items():
        if author_id not in stored:
            out.append((author_id, login, bool(login is not None and found.get(login.lower(), False))))
    return out


def unresolved_commits(responses, accounts):
    stored = {a["id"] for a in accounts if a["id"] is not None}
    found = account_lookup_found(responses)
    return [
        c for c in extract_commits(responses)
        if c[5] not in stored and not (c[7] is not None and found.get(c[7].lower(), False))
    ]


def complete_page_sets(responses):
    kinds = {"org_members": "members", "org_repos": "repos", "commits": "commits", "tags": "tags",
             "contributors": "contributors"}
    by_base = {}
    for r in responses:
        name = kind(r["url"])
        if name in kinds:
            base = r["url"].split("?")[0].split("#")[0]
            by_base.setdefault(base, []).append((kinds[name], r))
    out = []
    for base, entries in by_base.items():
        pages = {}
        for endpoint, r in entries:
            p = r["page"]
            if p not in pages or r["fetched_at"] > pages[p][1]["fetched_at"]:
                pages[p] = (endpoint, r)
        last_endpoint, last = max(pages.values(), key=lambda e: (e[1]["fetched_at"], e[1]["page"]))

        def items(r):
            body = decode(r["body"])
            return len(body) if isinstance(body, list) else None

        shorts = [p for p, (_, r) in pages.items() if items(r) is not None and items(r) < 100]
        k = min(shorts) if shorts else None
        complete = k is not None and all(
            p in pages and pages[p][1]["status"] == 200 and items(pages[p][1]) is not None
            and (p == k or items(pages[p][1]) == 100)
            for p in range(1, k + 1)
        )
        total = sum(items(pages[p][1]) for p in range(1, k + 1)) if complete else None
        out.append((base, last_endpoint, last["owner_id"], last["repository_id"], len(pages), total, complete))
    return out
