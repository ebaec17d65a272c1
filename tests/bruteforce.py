"""Slow, obvious re-implementations used only to check the Spark plans on small data."""

from __future__ import annotations

import json
import re

SKELETON = {
    "header": dict.fromkeys(["correlationId", "systemId", "extractionDate", "topicName"]),
    "device": dict.fromkeys(["domainName", "insertedDate", "lastModifiedDate", "name",
                             "description", "owner", "attributeSchemaName", "category",
                             "key", "id"]),
    "general": dict.fromkeys(["NRO_CONTRATO", "NOME_ANTIGO", "NOME_PLATAFORMA", "RESPONSAVEL",
                              "SITE_CRITICO", "STATUS", "STS_CRITICO", "STS_SITE_VIP",
                              "VENDOR"]),
    "location": dict.fromkeys(["AREA_OPERACIONAL", "BAIRRO", "CRO_1", "ESTADO", "GERENCIA",
                               "MUNICIPIO", "NOME_SITE", "REGIONAL", "RUA", "SIGLA_MUNICIPIO",
                               "SIGLA_UF", "SITE"]),
    "topology": dict.fromkeys(["CNL", "CONCENTRADOR", "DDD", "DESCRICAO",
                               "DESCRICAO_GRUPO_HARDWARE", "DESCRICAO_HARDWARE", "DEVICENAME",
                               "HOSTNAME", "IP", "MODELO", "REDE"]),
    "cm": {},
}

_ABSENT = object()


def _no_constants(name):
    raise ValueError(name)


def decode(text):
    if text is None:
        return None
    try:
        doc = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    return doc if isinstance(doc, dict) else None


def kind(v):
    if v is _ABSENT:
        return None
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def get(doc, path):
    cur = doc
    for name, idx in re.findall(r"\.([^.\[]+)|\[(\d+)\]", path[1:]):
        if name:
            if not isinstance(cur, dict) or name not in cur:
                return _ABSENT
            cur = cur[name]
        else:
            i = int(idx)
            if not isinstance(cur, list) or i >= len(cur):
                return _ABSENT
            cur = cur[i]
    return cur


def dim_key(doc, path):
    if doc is None:
        return None, "malformed"
    v = get(doc, path)
    k = kind(v)
    if k is None:
        return None, "key_missing"
    if k == "null":
        return None, "key_null"
    if k != "string":
        return None, "key_not_string"
    return v.upper(), None


def fact_key(doc, path, delim="/"):
    if doc is None:
        return None, "malformed"
    v = get(doc, path)
    k = kind(v)
    if k is None:
        return None, "key_missing"
    if k == "null":
        return None, "key_null"
    if k != "string":
        return None, "key_not_string"
    if delim not in v:
        return None, "no_delimiter"
    return v.split(delim, 1)[0].upper(), None


def distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def after_marks(rows, marks):
    m = {(r["topic"], r["partition"]): r["start_offset"] for r in marks}
    return [r for r in rows if (r["topic"], r["partition"]) not in m
            or r["offset"] >= m[(r["topic"], r["partition"])]]


def enrich(inv_rows, fact_rows, dim_path, fact_path, delim="/", target="enrichment"):
    """Sort every keyed record by (ts, side, partition, offset) and forward-fill per key."""
    events = []
    for r in distinct(inv_rows):
        doc = decode(r["value"])
        k, reason = dim_key(doc, dim_path)
        if reason is None:
            events.append((r["ts"], 0, r["partition"], r["offset"], k, r, doc))
    for r in distinct(fact_rows):
        doc = decode(r["value"])
        k, reason = fact_key(doc, fact_path, delim)
        if reason is None:
            events.append((r["ts"], 1, r["partition"], r["offset"], k, r, doc))
    events.sort(key=lambda e: e[:4])
    state = {}
    out = []
    for ts, side, part, off, k, r, doc in events:
        if side == 0:
            state[k] = (r, doc)
            continue
        hit = state.get(k)
        body = {n: v for n, v in doc.items() if n != target}
        body[target] = hit[1] if hit else SKELETON
        out.append({
            "topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
            "ts": r["ts"], "key": k, "matched": hit is not None,
            "dim_partition": hit[0]["partition"] if hit else None,
            "dim_offset": hit[0]["offset"] if hit else None,
            "value": body,
        })
    return out


def enrich_triggers(triggers, dim_path, fact_path, delim="/"):
    """Like :func:`enrich`, but over micro-batches: each batch sorted on its own, the
    lookup carried from one batch to the next. ``triggers`` is a list of (inv, facts)."""
    state = {}
    out = []
    for inv_rows, fact_rows in triggers:
        events = []
        for r in distinct(inv_rows):
            doc = decode(r["value"])
            k, reason = dim_key(doc, dim_path)
            if reason is None:
                events.append((r["ts"], 0, r["partition"], r["offset"], k, r))
        for r in distinct(fact_rows):
            doc = decode(r["value"])
            k, reason = fact_key(doc, fact_path, delim)
            if reason is None:
                events.append((r["ts"], 1, r["partition"], r["offset"], k, r))
        events.sort(key=lambda e: e[:4])
        for ts, side, part, off, k, r in events:
            if side == 0:
                state[k] = r
            else:
                hit = state.get(k)
                out.append({"offset": r["offset"], "matched": hit is not None,
                            "dim_offset": hit["offset"] if hit else None})
    return out
