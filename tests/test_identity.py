"""Holder and payer records linked into persons and companies."""

import os
from collections import defaultdict

from regmatch.plans import identity
from regmatch.spec import OWNER_TEXT, ROLL_TEXT

from tests import golden


def _groups(out):
    by_entity = defaultdict(set)
    for r in out.collect():
        by_entity[r.entity_id].add((r.source, r.tax_id, r.name))
    return {frozenset(g) for g in by_entity.values()}


def test_hand_worked_entities(spark, tmp_path):
    # Made-up people and tax ids (check letters valid where the id is meant to be valid).
    owners = golden._rows(spark, OWNER_TEXT, [
        (1, {"tit_nif": "12345678z", "tit_apenom": "José Pérez Gil"}),
        (2, {"tit_nif": " 12345678Z", "tit_apenom": "JOSE PEREZ GIL Y OTROS HEREDEIROS DE XXXXXXXX"}),
        (3, {"tit_nif": "00000000T", "tit_apenom": "ANA RUIZ"}),
        (4, {"tit_nif": "00000001R", "tit_apenom": "ANA RUIZ"}),
        (5, {"tit_nif": "NULL", "tit_apenom": ""}),
    ])
    roll = golden._rows(spark, ROLL_TEXT, [
        (1, {"NIF_SP_OT": "12345678Z", "Nombre_SP": "Jose Perez Gil"}),
        (2, {"NIF_SP_OT": None, "Nombre_SP": "ANA RUIZ"}),
        (3, {"NIF_SP_OT": "00000002W", "Nombre_SP": "LUIS SOL"}),
        (4, {"NIF_SP_OT": "", "Nombre_SP": "LUIS  SOL"}),
        (5, {"NIF_SP_OT": "99999999X", "Nombre_SP": "Luis Sol"}),
    ])
    out = identity.holder_identity_resolution(spark, owners, roll, work=str(tmp_path / "ids"))
    assert _groups(out) == {frozenset(g) for g in [
        {("holder", "12345678Z", "JOSE PEREZ GIL"), ("payer", "12345678Z", "JOSE PEREZ GIL")},
        {("holder", "00000000T", "ANA RUIZ")},
        {("holder", "00000001R", "ANA RUIZ")},
        {("payer", None, "ANA RUIZ")},
        {("payer", "00000002W", "LUIS SOL"), ("payer", None, "LUIS SOL"), ("payer", "99999999X", "LUIS SOL")},
    ]}
    rows = {(r.source, r.tax_id, r.name): r for r in out.collect()}
    assert rows[("holder", "12345678Z", "JOSE PEREZ GIL")].n_rows == 2
    assert rows[("payer", "00000002W", "LUIS SOL")].entity_tax_ids == 2


def test_entities_match_union_find(spark, sf0001, tmp_path):
    owners = spark.read.parquet(os.path.join(sf0001, "titular_bien_inmueble.parquet"))
    roll = spark.read.parquet(os.path.join(sf0001, "padron_lixo.parquet"))
    got = {r.record_id: r.entity_id for r in
           identity.holder_identity_resolution(spark, owners, roll, work=str(tmp_path / "ids")).collect()}
    records = identity.identity_records(owners, roll)
    parent = {r.record_id: r.record_id for r in records.collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    members = defaultdict(list)
    for r in identity.identity_links(records).collect():
        members[r.link].append(r.record_id)
    for ms in members.values():
        for m in ms[1:]:
            a, b = find(ms[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    assert got == {x: find(x) for x in parent}


def test_rounds_of_linking_move_numbers_only(spark, sf0001, tmp_path):
    owners = spark.read.parquet(os.path.join(sf0001, "titular_bien_inmueble.parquet"))
    roll = spark.read.parquet(os.path.join(sf0001, "padron_lixo.parquet"))
    identity.holder_identity_resolution(spark, owners, roll, work=str(tmp_path / "ids"))
    assert {kind for _, kind in spark.read.parquet(str(tmp_path / "ids/components/round-0")).dtypes} == {"bigint"}
