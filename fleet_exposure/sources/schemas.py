"""Declared schemas of the raw inputs.

Registry and lookup files arrive as text exactly as delivered (padding,
blanks, leading zeros), so every one of their columns is read as STRING and
typed by the cleaning step, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


_OWNER = ("other_names_1", "other_names_2", "other_names_3", "other_names_4", "other_names_5")

ACTIVE_SCHEMA = StructType(
    _text(
        "n_number", "serial_number", "mfr_mdl_code", "eng_mfr_mdl", "year_mfr",
        "type_registrant", "name", "street", "street2", "city", "state", "zip_code",
        "region", "county", "country", "last_action_date", "cert_issue_date",
        "certification", "type_aircraft", "type_engine", "status_code", "mode_s_code",
        "fract_owner", "air_worth_date", *_OWNER, "expiration_date",
    )
    + [StructField("unique_id", LongType())]
    + _text("kit_mfr", "kit_model")
)

DEREG_SCHEMA = StructType(
    _text(
        "n_number", "serial_number", "mfr_mdl_code", "status_code", "name",
        "street_mail", "street2_mail", "city_mail", "state_abbrev_mail", "zip_code_mail",
        "eng_mfr_mdl", "year_mfr", "certification", "region", "county_mail",
        "country_mail", "air_worth_date", "cancel_date", "mode_s_code",
        "indicator_group", "exp_country", "last_act_date", "cert_issue_date",
        "type_registrant", *_OWNER, "kit_mfr", "kit_model",
    )
)

AIRCRAFT_REF_SCHEMA = StructType(
    _text(
        "code", "mfr", "model", "type_acft", "type_eng", "ac_cat", "build_cert_ind",
        "no_eng", "no_seats", "ac_weight", "speed", "tc_data_sheet",
    )
)

ENGINE_REF_SCHEMA = StructType(_text("code", "mfr", "model", "type", "horsepower", "thrust"))

OCCURRENCES_SCHEMA = StructType(
    [
        StructField("ev_id", StringType()),
        StructField("report_no", StringType()),
        StructField("ev_type", StringType()),
        StructField("ev_date", DateType()),
        StructField("ev_time", StringType()),
        StructField("ev_city", StringType()),
        StructField("ev_state", StringType()),
        StructField("ev_country", StringType()),
        StructField("ev_highest_injury", StringType()),
        StructField("inj_tot_f", IntegerType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("synopsis", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

OCCURRENCE_AIRCRAFT_SCHEMA = StructType(
    [StructField("ev_id", StringType()), StructField("aircraft_key", IntegerType())]
    + _text(
        "regis_no", "acft_serial_no", "acft_make", "acft_model", "acft_category",
        "homebuilt", "damage", "far_part",
    )
)

# Deregistered-file column names and the shared names they map to.
DEREG_RENAMES = {
    "street_mail": "street",
    "street2_mail": "street2",
    "city_mail": "city",
    "state_abbrev_mail": "state",
    "zip_code_mail": "zip_code",
    "county_mail": "county",
    "country_mail": "country",
    "last_act_date": "last_action_date",
    "cancel_date": "expiration_date",
}

# Columns of the typed registry, in order, shared by both extracts.
REGISTRY_COLUMNS = (
    "source", "n_number", "serial_number", "mfr_mdl_code", "eng_mfr_mdl", "year_mfr",
    "type_registrant", "name", "street", "street2", "city", "state", "zip_code",
    "region", "county", "country", "last_action_date", "cert_issue_date",
    "certification", "air_worth_date", *_OWNER, "expiration_date", "kit_mfr", "kit_model",
)
REGISTRY_DATES = ("last_action_date", "cert_issue_date", "air_worth_date", "expiration_date")

# The 49 panel columns in published order, with their types.
PANEL_COLUMNS = (
    ("unique_id_line", "bigint"),
    ("unique_id_ac", "bigint"),
    ("n_number", "string"),
    ("serial_number", "string"),
    ("source", "string"),
    ("mfr_mdl_code", "string"),
    ("eng_mfr_mdl", "string"),
    ("type_registrant", "string"),
    ("street2_ind", "int"),
    ("city", "string"),
    ("state", "string"),
    ("zip_code", "string"),
    ("region", "string"),
    ("county", "string"),
    ("country", "string"),
    ("nu_registered", "bigint"),
    ("co_owners_num", "int"),
    ("co_ownership", "string"),
    ("nu_n_number", "bigint"),
    ("cert_issue_date", "date"),
    ("air_worth_date", "date"),
    ("expiration_date", "date"),
    ("last_action_date", "date"),
    ("airworthiness", "string"),
    ("operation", "string"),
    ("year_mfr", "int"),
    ("faa_acft_make", "string"),
    ("faa_acft_model", "string"),
    ("faa_acft_type_acft", "string"),
    ("faa_acft_type_eng", "string"),
    ("faa_acft_ac_cat", "string"),
    ("faa_acft_build_cert_ind", "string"),
    ("faa_acft_no_eng", "int"),
    ("faa_acft_no_seats", "int"),
    ("faa_acft_ac_weight", "string"),
    ("faa_acft_speed", "int"),
    ("faa_eng_make", "string"),
    ("faa_eng_model", "string"),
    ("faa_eng_type", "string"),
    ("faa_eng_hp", "int"),
    ("faa_eng_hp_char", "string"),
    ("faa_eng_thrust", "int"),
    ("faa_eng_thrust_char", "string"),
    ("kit_indyn", "string"),
    ("veh_age", "int"),
    ("start_date", "date"),
    ("end_date", "date"),
    ("ex", "double"),
    ("nu_cl", "bigint"),
)
PANEL_NAMES = tuple(n for n, _ in PANEL_COLUMNS)
# Column that an updated panel has beside these: the row's id in the panel before.
PREVIOUS_LINE_ID = "previous_line_id"
