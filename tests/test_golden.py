import pytest

from regmatch.plans import keyed
from regmatch.plans.prepare import prepare_owners, prepare_properties

from tests import golden


def test_keyed_ownership(spark):
    out = keyed.keyed_ownership(prepare_properties(golden.properties(spark)), prepare_owners(golden.owners(spark)))
    rows = out.collect()
    assert len(rows) == 7
    by_unit = {}
    for r in rows:
        by_unit.setdefault((r.id_parcela, r.numero_responsables), set()).add(r.dni_tit)
    assert by_unit[("P1", "1")] == {"T1", "T2"} and by_unit[("P1", "2")] == {"T3"}
