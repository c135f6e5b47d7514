"""Plain row-at-a-time implementations used by the tests.

They replay a feed one row at a time in plain Python, exactly as the rules
read, and are only meant for the small test tables.
"""

from __future__ import annotations

import re

import pandas as pd

TIME_RE = re.compile(r"([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?")


def _norm_time(t: str) -> str:
    parts = t.split(":")
    return f"{int(parts[0]):02d}:{parts[1]}:{parts[2] if len(parts) > 2 else '00'}"


def replay_inserts(appts: pd.DataFrame, known: dict, since) -> dict:
    """Insert the rows recorded from ``since`` on in Seq order; return {Seq: whether it was inserted}."""
    rows = appts.drop_duplicates(subset=["Seq"]).sort_values("Seq")
    old = rows[rows["RecordedAt"] < since].drop_duplicates(subset=["AppointmentId"], keep="last")
    pair = lambda r: None if pd.isna(r.BatchId) or pd.isna(r.VialId) else (int(r.BatchId), int(r.VialId))
    ids, pairs = set(old["AppointmentId"]), {pair(r) for r in old.itertuples(index=False)} - {None}
    inserted = {}
    for r in rows[rows["RecordedAt"] >= since].itertuples(index=False):
        ok = (not pd.isna(r.Date) and r.Time is not None and TIME_RE.fullmatch(r.Time)
              and (r.AdverseEffectEvent is None or len(r.AdverseEffectEvent) <= 255)
              and all(pd.isna(getattr(r, c)) or getattr(r, c) in known[c] for c in known)
              and r.AppointmentId not in ids and pair(r) not in pairs)
        inserted[r.Seq] = bool(ok)
        if ok:
            ids.add(r.AppointmentId)
            pairs |= {pair(r)} - {None}
    return inserted


def replay_appointments(appts: pd.DataFrame, patients: pd.DataFrame, providers: pd.DataFrame,
                        centers: pd.DataFrame, vaccines: pd.DataFrame, batches: pd.DataFrame) -> dict:
    """Apply distinct feed rows in Seq order to an empty table; return {AppointmentId: row}."""
    known = {
        "PatientId": set(patients["PatientId"].dropna()), "ProviderId": set(providers["ProviderId"].dropna()),
        "CenterId": set(centers["CenterId"].dropna()), "VialId": set(vaccines["VialId"].dropna()),
        "BatchId": set(batches["BatchId"].dropna()),
    }
    rows = appts.drop_duplicates(subset=["Seq"]).sort_values("Seq")
    stored: dict = {}
    holder: dict = {}  # (BatchId, VialId) -> AppointmentId currently storing it
    for r in rows.itertuples(index=False):
        if pd.isna(r.Date) or r.Time is None or not TIME_RE.fullmatch(r.Time):
            continue
        if r.AdverseEffectEvent is not None and len(r.AdverseEffectEvent) > 255:
            continue
        if any(not pd.isna(getattr(r, c)) and getattr(r, c) not in known[c] for c in known):
            continue
        pair = None if pd.isna(r.BatchId) or pd.isna(r.VialId) else (int(r.BatchId), int(r.VialId))
        if pair is not None and holder.get(pair, r.AppointmentId) != r.AppointmentId:
            continue
        prev = stored.get(r.AppointmentId)
        if prev is not None and prev["pair"] is not None and holder.get(prev["pair"]) == r.AppointmentId:
            del holder[prev["pair"]]
        if pair is not None:
            holder[pair] = r.AppointmentId
        stored[r.AppointmentId] = {"Seq": r.Seq, "Time": _norm_time(r.Time), "pair": pair}
    return stored


def identity_clusters(patients: pd.DataFrame, phones: pd.DataFrame) -> dict:
    """{PatientId: (ClusterId, ClusterSize)} by union-find over shared phones and emails."""
    ids = set(patients["PatientId"].dropna().astype(int))
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups: dict = {}
    for r in phones.itertuples(index=False):
        if pd.isna(r.PatientId) or r.PhoneNumber is None or int(r.PatientId) not in ids:
            continue
        groups.setdefault(("p", r.PhoneNumber), []).append(int(r.PatientId))
    for r in patients.itertuples(index=False):
        if r.Email is None or pd.isna(r.PatientId):
            continue
        groups.setdefault(("e", r.Email.strip().lower()), []).append(int(r.PatientId))
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    roots = {i: find(i) for i in ids}
    sizes: dict = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {i: (r, sizes[r]) for i, r in roots.items()}


def replay_requests(stored: dict, requests: list[tuple], known: dict) -> dict:
    """Apply ``(Seq, AppointmentId, {column: value})`` in turn to ``{AppointmentId: {column: value}}``.

    Returns {Seq: (AppointmentId, whether it was applied, the stored row right after)}.
    """
    stored = {key: dict(row) for key, row in stored.items()}
    result = {}
    for seq, key, changes in sorted(requests, key=lambda request: request[0]):
        new = stored.get(key, {}) | changes
        pair = (new.get("BatchId"), new.get("VialId"))
        ok = (key in stored and changes.get("Date", 0) is not None
              and ("Time" not in changes or bool(changes["Time"] and TIME_RE.fullmatch(changes["Time"])))
              and len(changes.get("AdverseEffectEvent") or "") <= 255
              and all(changes.get(c) is None or changes[c] in known[c] for c in known)
              and (None in pair or not any((row["BatchId"], row["VialId"]) == pair for other, row in stored.items() if other != key)))
        if ok:
            stored[key] = new
        result[seq] = (key, ok, stored.get(key))
    return result
