"""Extraction, cleaning, star schema and audits against the DuckDB SQL that states their result."""

from __future__ import annotations

import pytest

from revcycle.plans import audits, staging, star

from .conftest import assert_same_rows, duck_for

CASES = [
    (staging.extract_patients, staging.EXTRACT_PATIENTS_SQL, False),
    (staging.extract_transactions, staging.EXTRACT_TRANSACTIONS_SQL, False),
    (staging.extract_providers, staging.EXTRACT_PROVIDERS_SQL, False),
    (staging.ingest_claim_folder, staging.INGEST_CLAIM_FOLDER_SQL, False),
    (staging.clean_patients, staging.CLEAN_PATIENTS_SQL, False),
    (staging.clean_claims, staging.CLEAN_CLAIMS_SQL, False),
    (staging.patient_mix_by_age_band, staging.PATIENT_MIX_BY_AGE_BAND_SQL, False),
    (staging.stage_row_counts, staging.STAGE_ROW_COUNTS_SQL, False),
    (star.assign_surrogate_keys, star.ASSIGN_SURROGATE_KEYS_SQL, False),
    (star.build_dim_providers, star.BUILD_DIM_PROVIDERS_SQL, False),
    (star.build_dim_procedures, star.BUILD_DIM_PROCEDURES_SQL, False),
    (star.build_dim_date, star.BUILD_DIM_DATE_SQL, True),
    (star.build_dim_patients, star.BUILD_DIM_PATIENTS_SQL, False),
    (star.build_fact_transactions, star.BUILD_FACT_TRANSACTIONS_SQL, False),
    (audits.audit_txn_orphan_patient, audits.AUDIT_TXN_ORPHAN_PATIENT_SQL, False),
    (audits.audit_txn_orphan_provider, audits.AUDIT_TXN_ORPHAN_PROVIDER_SQL, False),
    (audits.audit_txn_orphan_procedure, audits.AUDIT_TXN_ORPHAN_PROCEDURE_SQL, False),
    (audits.audit_txn_orphan_date, audits.AUDIT_TXN_ORPHAN_DATE_SQL, False),
    (audits.audit_claim_orphan_patient, audits.AUDIT_CLAIM_ORPHAN_PATIENT_SQL, False),
    (audits.audit_claim_orphan_provider, audits.AUDIT_CLAIM_ORPHAN_PROVIDER_SQL, False),
    (audits.audit_claim_orphan_procedure, audits.AUDIT_CLAIM_ORPHAN_PROCEDURE_SQL, False),
    (audits.audit_claim_orphan_date, audits.AUDIT_CLAIM_ORPHAN_DATE_SQL, False),
    (audits.audit_txn_null_keys, audits.AUDIT_TXN_NULL_KEYS_SQL, False),
    (audits.audit_claim_null_keys, audits.AUDIT_CLAIM_NULL_KEYS_SQL, False),
    (audits.audit_txn_amount, audits.AUDIT_TXN_AMOUNT_SQL, False),
    (audits.audit_claim_amount, audits.AUDIT_CLAIM_AMOUNT_SQL, False),
    (audits.audit_dates, audits.AUDIT_DATES_SQL, False),
    (audits.audit_required_fields, audits.AUDIT_REQUIRED_FIELDS_SQL, False),
    (audits.first_offenders, audits.FIRST_OFFENDERS_SQL, True),
    (audits.audit_primary_keys, audits.AUDIT_PRIMARY_KEYS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, tables_dir, job, sql, ordered):
    df = job(spark, tables_dir)
    assert_same_rows(df, duck_for(tables_dir).execute(sql).fetchall(), ordered=ordered)


def test_single_pass_audits_equal_direct_audits(spark, tables_dir):
    from revcycle.operators import audit as ops
    from revcycle.sources import tables

    sets = audits.key_sets(spark, tables_dir)
    derived = {
        **ops.audits_from_transaction_issues(ops.transaction_issues(tables.hospital_transactions(spark, tables_dir), sets)),
        **ops.audits_from_claim_issues(ops.claim_issues(tables.hospital_claims(spark, tables_dir), sets)),
    }
    assert len(derived) == 12
    for name, df in derived.items():
        direct = audits.AUDITS[name](spark, tables_dir)
        assert df.columns == direct.columns, name
        assert sorted(map(tuple, df.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str), name


def test_audit_summary_counts(spark, sf_small):
    got = dict(audits.audit_summary(spark, sf_small).collect())
    assert set(got) == set(audits.AUDITS)
    assert got["audit_txn_orphan_date"] == audits.audit_txn_orphan_date(spark, sf_small).count()
    cc = audits.audit_column_constraints(spark, sf_small)
    assert got["audit_column_constraints"] == cc.where("violations > 0").count()


def test_extract_status_counts_observed_on_write(spark, sf_small):
    from revcycle.plans.staging import warehouse_for

    staging.extract_transactions(spark, sf_small)
    status = {r.source: r for r in warehouse_for(spark, sf_small).read("extracted_transactions_status").collect()}
    con = duck_for(sf_small)
    for h in ("hospital_a", "hospital_b"):
        n = con.execute(f"SELECT count(*) FROM {h}_transactions").fetchone()[0]
        assert status[h].accepted and status[h].rows == n and status[h].error is None


def test_fact_claims_rows_and_key_order(spark, tables_dir):
    fact = star.build_fact_claims(spark, tables_dir)
    want = duck_for(tables_dir).execute(star.FACT_CLAIMS_WITHOUT_KEY_SQL).fetchall()
    assert_same_rows(fact.drop("claim_key"), want)
    order = ["source_hospital", "claimid", "modified_date", "paid_amount", "claim_status", "claim_amount"]
    rows = sorted(fact.select("claim_key", *order).collect(), key=lambda r: r.claim_key)
    assert [r.claim_key for r in rows] == list(range(1, len(rows) + 1))

    def position(r):  # nulls first, then ascending values
        return tuple((v is not None, v) if v is not None else (False, 0) for v in list(r)[1:])

    assert all(position(a) <= position(b) for a, b in zip(rows, rows[1:]))


def test_column_constraints_equal_a_brute_force_count(spark, tables_dir):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    want = set()
    for table_name in audits.CONSTRAINED_TABLES:
        data = pq.read_table(os.path.join(tables_dir, f"{table_name}.parquet"))
        for field in data.schema:
            if table_name == "hospital_b_patients" and field.name.lower() in ("email", "insurance"):
                continue
            values = data.column(field.name).to_pylist()
            want.add((table_name, field.name, "not_null", sum(v is None for v in values)))
            if pa.types.is_string(field.type) or pa.types.is_large_string(field.type):
                limit = 100 if field.name.lower() == "address" else 50
                over = sum(v is not None and len(v) > limit for v in values)
                want.add((table_name, field.name, f"max_length_{limit}", over))
    got = {tuple(r) for r in audits.audit_column_constraints(spark, tables_dir).collect()}
    assert got == want
