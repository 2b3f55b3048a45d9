"""Schema definitions for all input tables."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSchema:
    """A table's column types, optional columns and export file names.

    `file_order` names the column that records each row's position in the export.
    """

    columns: dict[str, str]
    optional: set[str] = field(default_factory=set)
    export_names: tuple[str, ...] = ()
    file_order: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


TABLE_SCHEMAS = {
    "chartevents": TableSchema(
        {
            "row_id": "bigint",
            "hadm_id": "bigint",
            "itemid": "bigint",
            "charttime": "timestamp_ntz",
            "storetime": "timestamp_ntz",
            "value": "string",
            "valueuom": "string",
        },
        optional={"storetime", "valueuom"},
        export_names=("CHARTEVENTS.csv.gz",),
        file_order="row_id",
    ),
    "admissions": TableSchema(
        {
            "hadm_id": "bigint",
            "subject_id": "bigint",
            "admittime": "timestamp_ntz",
            "dischtime": "timestamp_ntz",
            "deathtime": "timestamp_ntz",
            "diagnosis": "string",
        },
        export_names=("ADMISSIONS.csv.gz",),
    ),
    "patients": TableSchema(
        {"subject_id": "bigint", "gender": "string", "dob": "timestamp_ntz"},
        export_names=("PATIENTS.csv.gz",),
    ),
    "diagnoses_icd": TableSchema(
        {"hadm_id": "bigint", "seq_num": "int", "icd9_code": "string"},
        optional={"seq_num"},
        export_names=("DIAGNOSES_ICD.csv.gz",),
    ),
    "procedureevents": TableSchema(
        {
            "row_id": "bigint",
            "hadm_id": "bigint",
            "itemid": "bigint",
            "starttime": "timestamp_ntz",
            "value": "double",
        },
        export_names=("PROCEDUREEVENTS.csv.gz", "PROCEDUREEVENTS_MV.csv.gz"),
        file_order="row_id",
    ),
    "d_items": TableSchema(
        {
            "itemid": "bigint",
            "label": "string",
            "dbsource": "string",
            "linksto": "string",
        },
        optional={"dbsource", "linksto"},
        export_names=("D_ITEMS.csv.gz",),
    ),
    "concept_entries": TableSchema(
        {
            "line_no": "bigint",
            "name": "string",
            "itemid": "bigint",
            "dbsource": "string",
            "linksto": "string",
            "unitname": "string",
        },
        optional={"dbsource", "unitname"},
        export_names=("CONCEPT_ENTRIES.csv.gz",),
        file_order="line_no",
    ),
    "registry_patients": TableSchema(
        {
            "pin": "string",
            "site": "string",
            "sex": "string",
            "age_five_year_intervals": "double",
            "weight": "double",
            "comorbidity_chronic_kidney_disease": "int",
            "comorbidity_obesity": "int",
            "comorbidity_chronic_cardiac_disease": "int",
            "comorbidity_asthma": "int",
            "date_discharge": "string",
            "date_outcome": "string",
            "final_outcome_death": "int",
            "final_outcome_unknown": "int",
        },
        optional={"site"},
        export_names=("patients.csv",),
    ),
    "registry_daily": TableSchema(
        {
            "row_id": "bigint",
            "pin": "string",
            "date_daily": "string",
            "day": "int",
            "serum_creatinine": "double",
            "haemoglobin": "double",
            "platelet_count": "double",
            "glucose": "double",
            "sao2": "double",
            "systolic_pressure": "double",
            "diastolic_pressure": "double",
            "blood_urea_nitrogen": "double",
            "ph": "double",
            "paco2": "double",
            "pao2": "double",
            "remark": "string",
        },
        optional={"paco2", "pao2", "remark"},
        export_names=("daily.csv",),
        file_order="row_id",
    ),
    "addition_sequences": TableSchema(
        {"seq_id": "bigint", "split": "string", "steps": "array<array<int>>"}
    ),
    "sequence_models": TableSchema(
        {
            "model": "string",
            "features": "array<string>",
            "units": "int",
            "kernel": "array<array<double>>",
            "recurrent": "array<array<double>>",
            "bias": "array<double>",
            "head": "array<double>",
            "head_bias": "double",
            "activation": "string",
            "background": "array<array<double>>",
            "background_weight": "array<double>",
        }
    ),
    "boosted_trees": TableSchema(
        {
            "tree_id": "bigint",
            "nodes": "array<struct<feature: string, threshold: double, below: int, above: int,"
            " leaf: double, cover: double>>",
        }
    ),
}
TABLE_SCHEMAS["hospital_models"] = TABLE_SCHEMAS["sequence_models"]
