"""Declared table specifications.

Each table carries its declared column types, column defaults, allowed enum
values, primary and unique keys and foreign keys. The typed loader, the data
quality checks, the cascading maintenance jobs and the snapshot tools all read
these specs, so a schema change is made in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``columns`` of a child table to ``parent_columns`` of ``parent``."""

    name: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    on_delete: str = "RESTRICT"  # CASCADE, SET NULL or RESTRICT
    on_update: str = "RESTRICT"  # CASCADE or RESTRICT


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    primary_key: tuple[str, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)  # column -> Spark SQL literal
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    json_columns: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    tenant_owned: bool = True

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def not_null(self) -> list[str]:
        return [f.name for f in self.schema.fields if not f.nullable]


def _fk(name, cols, parent, pcols, on_delete="RESTRICT", on_update="RESTRICT"):
    return ForeignKey(name, tuple(cols), parent, tuple(pcols), on_delete, on_update)


def _tenant_fk(on_update="CASCADE"):
    return _fk("tenant", ["tenant_id"], "tenant", ["tenant_id"], "CASCADE", on_update)


# Allowed enum values, as declared by the hospital schema.
TENANT_STATUS = ("active", "suspended", "trial", "expired", "pending_dns", "pending_payment", "inactive", "deleted")
PLAN_TYPE = ("free", "trial", "basic", "professional", "enterprise", "custom")
SUBSCRIPTION_STATUS = ("trial", "active", "expired", "suspended", "cancelled", "pending_payment")
BILLING_CYCLE = ("monthly", "annual", "lifetime")
CAMPAIGN_CHANNEL = ("whatsapp", "email", "sms", "push")
CAMPAIGN_TYPE = ("bulk", "triggered", "scheduled", "immediate")
CAMPAIGN_STATUS = ("draft", "scheduled", "processing", "completed", "failed", "paused")
QUEUE_STATUS = ("pending", "processing", "sent", "failed", "cancelled")
STOCK_STATUS = ("ACTIVE", "EXPIRED", "DEPLETED", "QUARANTINE")
RETURN_STATUS = ("NOT_RETURNED", "PARTIALLY_RETURNED", "FULLY_RETURNED")
PO_STATUS = ("DRAFT", "PENDING_APPROVAL", "APPROVED", "RECEIVED", "CANCELLED", "PARTIALLY_RECEIVED")
FBR_SYNC_STATUS = ("pending", "synced", "failed", "skipped", "disabled")
SLIP_TYPE = ("OPD", "INDOOR", "EMERGENCY", "PROCEDURE", "LAB")
PROCEDURE_TYPE = ("planned", "unplanned")
ITEM_STATUS = ("In Stock", "Out of Stock", "Expired")
TRANSACTION_TYPE = ("PURCHASE", "DISPENSE", "ADJUSTMENT", "RETURN", "WASTAGE", "TRANSFER")
BED_STATUS = ("available", "occupied", "maintenance", "reserved")
BED_ACTION = ("admitted", "discharged", "transferred_in", "transferred_out")
LOG_STATUS = ("pending", "sent", "delivered", "read", "failed")
VALUE_TYPE = ("string", "number", "boolean", "json", "array")


SPECS: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> None:
    SPECS[spec.name] = spec


_add(TableSpec(
    "tenant",
    "tenant_id string not null, tenant_name string not null, tenant_subdomain string not null, "
    "tenant_status string, subscription_plan string, subscription_start_date date, subscription_end_date date, "
    "max_users int, max_patients int, storage_limit_gb int, features string, contact_email string, "
    "contact_phone string, address string, notes string, created_at timestamp_ntz not null, created_by string, "
    "updated_at timestamp_ntz, updated_by string, current_plan_id string, license_key string, "
    "subscription_auto_renew int",
    ("tenant_id",), (("tenant_subdomain",),),
    defaults={"tenant_status": "'trial'", "subscription_plan": "'basic'", "max_users": "50",
              "max_patients": "10000", "storage_limit_gb": "100", "created_by": "'system'",
              "current_plan_id": "'PL-TRIAL'", "subscription_auto_renew": "1"},
    enums={"tenant_status": TENANT_STATUS}, json_columns=("features",), tenant_owned=False,
))

_add(TableSpec(
    "subscription_plan",
    "plan_id string not null, plan_name string not null, plan_description string, plan_type string not null, "
    "monthly_price decimal(10,2) not null, annual_price decimal(10,2) not null, currency string not null, "
    "max_users int, max_patients int, max_storage_gb int, max_api_calls_per_day int, included_modules string, "
    "included_components string, trial_days int, allow_trial int, is_active int, is_public int, sort_order int, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, created_by string, updated_by string",
    ("plan_id",),
    defaults={"currency": "'PKR'", "trial_days": "0", "allow_trial": "0", "is_active": "1", "is_public": "1",
              "sort_order": "0"},
    enums={"plan_type": PLAN_TYPE}, json_columns=("included_modules", "included_components"), tenant_owned=False,
))

_add(TableSpec(
    "tenant_subscription",
    "subscription_id bigint not null, tenant_id string not null, plan_id string not null, "
    "start_date timestamp_ntz not null, end_date timestamp_ntz, trial_end_date timestamp_ntz, "
    "status string not null, auto_renew int, billing_cycle string not null, amount_paid decimal(10,2) not null, "
    "currency string not null, next_billing_date timestamp_ntz, grace_period_days int, "
    "grace_period_end timestamp_ntz, cancelled_at timestamp_ntz, cancelled_by string, cancellation_reason string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, created_by string, updated_by string",
    ("subscription_id",),
    defaults={"status": "'trial'", "auto_renew": "1", "billing_cycle": "'monthly'", "amount_paid": "0.00",
              "currency": "'PKR'", "grace_period_days": "7"},
    enums={"status": SUBSCRIPTION_STATUS, "billing_cycle": BILLING_CYCLE},
    foreign_keys=(_tenant_fk(), _fk("plan", ["plan_id"], "subscription_plan", ["plan_id"], "RESTRICT", "CASCADE")),
))

_add(TableSpec(
    "patient",
    "patient_id bigint not null, tenant_id string not null, patient_mrid string not null, "
    "patient_name string not null, patient_mobile string not null, patient_cnic string, guardian_cnic string, "
    "patient_password string not null, patient_email string, patient_gender string not null, patient_dob date, "
    "patient_age string not null, patient_blood_group string, patient_address string, "
    "patient_delete int not null, patient_last_login timestamp_ntz, created_at timestamp_ntz not null, "
    "created_by string not null, updated_at timestamp_ntz, updated_by string",
    ("patient_id",), (("tenant_id", "patient_mrid"),),
    defaults={"patient_delete": "0"},
    foreign_keys=(_tenant_fk(),),
))

_add(TableSpec(
    "slip",
    "slip_id bigint not null, tenant_id string not null, slip_uuid string not null, slip_mrid string not null, "
    "slip_patient_name string not null, slip_patient_mobile string not null, slip_patient_cnic string, "
    "slip_disposal string not null, slip_department string, slip_doctor string not null, slip_appointment string, "
    "slip_payment_mode string, slip_payment_detail string, slip_fee int, slip_discount int, slip_payable int, "
    "slip_paid int, slip_balance int, slip_procedure string, slip_service string, slip_type string not null, "
    "admission_date timestamp_ntz, slip_delete int not null, created_at timestamp_ntz not null, "
    "created_by string not null, updated_at timestamp_ntz, updated_by string, slip_tax_details string, "
    "fbr_invoice_number string, fbr_qr_code_url string, fbr_sync_status string not null, "
    "fbr_response_message string, fbr_synced_at timestamp_ntz, fbr_retry_count int, room_id bigint, "
    "bed_id bigint, admission_notes string, estimated_duration_days int, procedure_type string, "
    "procedure_reason string, is_readmission int, readmission_reason string, relationship_context string",
    ("slip_id",),
    defaults={"slip_delete": "1", "fbr_sync_status": "'pending'", "fbr_retry_count": "0", "is_readmission": "0"},
    enums={"slip_type": SLIP_TYPE, "fbr_sync_status": FBR_SYNC_STATUS, "procedure_type": PROCEDURE_TYPE},
    json_columns=("slip_tax_details",),
    foreign_keys=(_tenant_fk(),),
))

_add(TableSpec(
    "bill",
    "bill_id bigint not null, tenant_id string not null, bill_uuid string not null, slip_uuid string, "
    "patient_mrid string not null, patient_name string not null, patient_mobile string not null, "
    "patient_cnic string, bill_doctor string, bill_disposal string, bill_vitals string not null, "
    "bill_payment_mode string, bill_payment_detail string, bill_total int not null, bill_payable int not null, "
    "bill_paid int not null, bill_discount int not null, bill_balance int not null, bill_type string, "
    "discharge_date timestamp_ntz, admission_duration_hours decimal(10,2), bill_delete int not null, "
    "created_at timestamp_ntz not null, created_by string, updated_at timestamp_ntz, updated_by string, "
    "bill_tax_details string, fbr_invoice_number string, fbr_qr_code_url string, fbr_sync_status string not null, "
    "fbr_response_message string, fbr_synced_at timestamp_ntz, fbr_retry_count int, room_id bigint, "
    "bed_id bigint, room_charges decimal(10,2), is_referral_case int, referral_hospital string, "
    "referral_date timestamp_ntz, referral_reason string, referral_doctor_name string, referral_contact string, "
    "referral_notes string, referral_documented_by string, is_death_case int, death_date timestamp_ntz, "
    "death_reason string, death_location string, death_notes string, death_reported_by string, "
    "death_family_notified int, death_duration_hours decimal(10,2), death_documented_by string",
    ("bill_id",), (("bill_uuid",),),
    defaults={"bill_delete": "1", "fbr_sync_status": "'pending'", "fbr_retry_count": "0",
              "is_referral_case": "0", "is_death_case": "0", "death_family_notified": "0"},
    enums={"fbr_sync_status": FBR_SYNC_STATUS}, json_columns=("bill_vitals", "bill_tax_details"),
    foreign_keys=(_tenant_fk(), _fk("slip", ["slip_uuid"], "slip", ["slip_uuid"], "SET NULL", "CASCADE")),
))

_add(TableSpec(
    "medicine",
    "medicine_id bigint not null, tenant_id string not null, medicine_code string, medicine_name string not null, "
    "generic_name string, medicine_type string, strength string, unit_of_measure string, manufacturer string, "
    "therapeutic_class string, reorder_level int, min_stock_level int, max_stock_level int, "
    "storage_instructions string, is_controlled_substance int, is_active int, created_at timestamp_ntz not null, "
    "created_by string not null, updated_at timestamp_ntz, updated_by string",
    ("medicine_id",), (("tenant_id", "medicine_code"),),
    defaults={"reorder_level": "10", "min_stock_level": "5", "is_controlled_substance": "0", "is_active": "1"},
    foreign_keys=(_tenant_fk(),),
))

_add(TableSpec(
    "purchase_orders",
    "po_id bigint not null, tenant_id string not null, po_number string not null, supplier_id bigint not null, "
    "po_date date not null, expected_delivery_date date, actual_delivery_date date, po_status string not null, "
    "total_amount decimal(12,2) not null, total_tax decimal(10,2), grand_total decimal(12,2) not null, "
    "payment_terms string, shipping_address string, notes string, approved_by string, approved_at timestamp_ntz, "
    "rejection_reason string, received_by string, received_at timestamp_ntz, grn_number string, "
    "created_at timestamp_ntz not null, created_by string not null, updated_at timestamp_ntz, updated_by string",
    ("po_id",), (("tenant_id", "po_number"),),
    defaults={"po_status": "'DRAFT'", "total_amount": "0.00", "total_tax": "0.00", "grand_total": "0.00"},
    enums={"po_status": PO_STATUS},
    foreign_keys=(_tenant_fk(),),
))

_add(TableSpec(
    "pharmacy_stock",
    "stock_id bigint not null, tenant_id string not null, medicine_id bigint not null, "
    "batch_number string not null, expiry_date date not null, quantity_received int not null, "
    "quantity_in_stock int not null, unit_cost decimal(10,2) not null, supplier_id bigint, po_id bigint, "
    "grn_number string, received_date date not null, storage_location string, status string not null, "
    "notes string, created_at timestamp_ntz not null, created_by string not null, updated_at timestamp_ntz, "
    "updated_by string",
    ("stock_id",), (("tenant_id", "medicine_id", "batch_number"),),
    defaults={"status": "'ACTIVE'"},
    enums={"status": STOCK_STATUS},
    foreign_keys=(
        _tenant_fk(),
        _fk("medicine", ["tenant_id", "medicine_id"], "medicine", ["tenant_id", "medicine_id"], "CASCADE", "CASCADE"),
        _fk("purchase_order", ["po_id"], "purchase_orders", ["po_id"], "SET NULL", "CASCADE"),
    ),
))

_add(TableSpec(
    "pharmacy_dispensing",
    "dispensing_id bigint not null, tenant_id string not null, dispensing_reference string not null, "
    "patient_mrid string not null, patient_name string not null, prescription_id bigint, bill_uuid string, "
    "medicine_id bigint not null, medicine_name string not null, quantity_dispensed int not null, "
    "unit_of_measure string, batch_details string, total_cost decimal(10,2) not null, dispensed_by string not null, "
    "dispensed_at timestamp_ntz not null, patient_signature string, notes string, return_status string not null, "
    "return_quantity int, return_date date, return_notes string, created_at timestamp_ntz not null, "
    "created_by string not null, updated_at timestamp_ntz, updated_by string",
    ("dispensing_id",), (("tenant_id", "dispensing_reference"),),
    defaults={"return_status": "'NOT_RETURNED'", "return_quantity": "0"},
    enums={"return_status": RETURN_STATUS}, json_columns=("batch_details",),
    foreign_keys=(
        _tenant_fk(),
        _fk("medicine", ["tenant_id", "medicine_id"], "medicine", ["tenant_id", "medicine_id"], "RESTRICT", "CASCADE"),
    ),
))

_add(TableSpec(
    "campaign",
    "campaign_id bigint not null, tenant_id string not null, campaign_name string not null, "
    "campaign_alias string not null, campaign_segment bigint not null, campaign_message bigint not null, "
    "campaign_channel string, campaign_type string, trigger_event string, trigger_conditions string, "
    "message_template string, priority int, campaign_status string, scheduled_at timestamp_ntz not null, "
    "batches_sent int, batch_size int, expires_at timestamp_ntz, completion_time timestamp_ntz, "
    "total_contacts int, success_count int, failure_count int, approved_by string, approved_at timestamp_ntz, "
    "tags string, created_at timestamp_ntz not null, created_by string, updated_at timestamp_ntz, "
    "updated_by string",
    ("campaign_id",),
    defaults={"campaign_channel": "'whatsapp'", "campaign_type": "'bulk'", "priority": "5",
              "campaign_status": "'draft'", "batches_sent": "0", "batch_size": "100", "total_contacts": "0",
              "success_count": "0", "failure_count": "0"},
    enums={"campaign_channel": CAMPAIGN_CHANNEL, "campaign_type": CAMPAIGN_TYPE,
           "campaign_status": CAMPAIGN_STATUS},
    json_columns=("trigger_conditions", "tags"),
    foreign_keys=(_tenant_fk(),),
))

_add(TableSpec(
    "campaign_queue",
    "queue_id bigint not null, tenant_id string not null, campaign_id bigint not null, "
    "patient_mrid string not null, contact_info string not null, message_data string not null, status string, "
    "scheduled_at timestamp_ntz not null, processed_at timestamp_ntz, retry_count int, channel_type string, "
    "error_message string, created_at timestamp_ntz not null, updated_at timestamp_ntz not null",
    ("queue_id",),
    defaults={"status": "'pending'", "retry_count": "0"},
    enums={"status": QUEUE_STATUS, "channel_type": CAMPAIGN_CHANNEL}, json_columns=("message_data",),
    foreign_keys=(
        _tenant_fk(),
        _fk("campaign", ["campaign_id"], "campaign", ["campaign_id"], "CASCADE", "CASCADE"),
    ),
))

# Tables that only the derived operators read.

_add(TableSpec(
    "supplier",
    "supplier_id bigint not null, tenant_id string not null, supplier_name string not null, "
    "supplier_alias string not null, supplier_contact string, supplier_email string, supplier_address string, "
    "created_at timestamp_ntz not null, created_by string not null, updated_at timestamp_ntz, updated_by string",
    ("supplier_id",), foreign_keys=(_tenant_fk(),),
))

_add(TableSpec(
    "purchase_order_items",
    "po_item_id bigint not null, tenant_id string not null, po_id bigint not null, medicine_id bigint, "
    "item_name string not null, item_description string, quantity_ordered int not null, "
    "quantity_received int not null, unit_price decimal(10,2) not null, tax_percentage decimal(5,2), "
    "tax_amount decimal(10,2), line_total decimal(12,2) not null, line_total_with_tax decimal(12,2) not null, "
    "unit_of_measure string, notes string, created_at timestamp_ntz not null, created_by string not null, "
    "updated_at timestamp_ntz, updated_by string",
    ("po_item_id",), defaults={"quantity_received": "0", "tax_percentage": "0.00", "tax_amount": "0.00"},
    foreign_keys=(_tenant_fk(), _fk("order", ["po_id"], "purchase_orders", ["po_id"], "CASCADE", "CASCADE")),
))

_add(TableSpec(
    "inventory",
    "item_id bigint not null, tenant_id string not null, item_name string not null, item_category string not null, "
    "item_quantity int not null, item_price_one decimal(10,2) not null, item_price_all decimal(10,2) not null, "
    "supplier_id bigint, item_supplier string, item_expiry_date date, item_status string not null, "
    "reorder_level int, reorder_quantity int, unit_of_measure string, storage_location string, "
    "last_purchase_date date, last_purchase_price decimal(10,2), min_stock_level int, max_stock_level int, "
    "created_at timestamp_ntz not null, created_by string not null, updated_at timestamp_ntz, updated_by string",
    ("item_id",), defaults={"item_status": "'In Stock'", "reorder_level": "10", "reorder_quantity": "50"},
    enums={"item_status": ITEM_STATUS},
    foreign_keys=(_tenant_fk(), _fk("supplier", ["supplier_id"], "supplier", ["supplier_id"], "SET NULL", "CASCADE")),
))

_add(TableSpec(
    "inventory_alerts",
    "alert_id bigint not null, tenant_id string not null, item_id bigint not null, reorder_level int not null, "
    "reorder_quantity int not null, max_stock_level int, alert_enabled int, alert_recipients string, "
    "last_alert_sent timestamp_ntz, created_at timestamp_ntz not null, created_by string not null, "
    "updated_at timestamp_ntz, updated_by string",
    ("alert_id",), (("tenant_id", "item_id"),), defaults={"alert_enabled": "1"},
    json_columns=("alert_recipients",),
    foreign_keys=(_tenant_fk(), _fk("item", ["item_id"], "inventory", ["item_id"], "CASCADE", "CASCADE")),
))

_add(TableSpec(
    "inventory_transactions",
    "transaction_id bigint not null, tenant_id string not null, item_id bigint not null, "
    "transaction_type string not null, transaction_reference string, quantity_change int not null, "
    "quantity_before int not null, quantity_after int not null, unit_cost decimal(10,2), total_cost decimal(12,2), "
    "supplier_id bigint, batch_number string, expiry_date date, notes string, created_at timestamp_ntz not null, "
    "created_by string not null",
    ("transaction_id",), enums={"transaction_type": TRANSACTION_TYPE},
    foreign_keys=(_tenant_fk(), _fk("item", ["item_id"], "inventory", ["item_id"], "CASCADE", "CASCADE")),
))

_add(TableSpec(
    "tax_settings",
    "tax_id bigint not null, tenant_id string not null, tax_name string not null, tax_alias string not null, "
    "tax_code string not null, tax_percentage decimal(5,2) not null, is_compound int not null, "
    "calculation_order int not null, apply_to_slip_type string not null, applies_above_amount decimal(15,2), "
    "applies_below_amount decimal(15,2), department_specific string, doctor_type_specific string, "
    "tax_account_code string, effective_from date, effective_to date, tax_status int not null, "
    "created_at timestamp_ntz not null, created_by string not null, updated_at timestamp_ntz, updated_by string",
    ("tax_id",), defaults={"is_compound": "0", "calculation_order": "1", "apply_to_slip_type": "'*'",
                           "tax_status": "1"},
    foreign_keys=(_tenant_fk(),),
))

_add(TableSpec(
    "room",
    "room_id bigint not null, tenant_id string not null, room_name string not null, room_alias string not null, "
    "room_description string, room_rate int not null, room_status int not null, created_at timestamp_ntz not null, "
    "created_by string not null, updated_at timestamp_ntz, updated_by string, room_category string, "
    "room_floor string, room_wing string, total_beds int, occupied_beds int",
    ("room_id",), defaults={"room_status": "1", "total_beds": "0", "occupied_beds": "0"},
    foreign_keys=(_tenant_fk(),),
))

_add(TableSpec(
    "bed",
    "bed_id bigint not null, tenant_id string not null, bed_number string not null, room_id bigint not null, "
    "bed_status string, current_patient_mrid string, current_bill_uuid string, occupied_at timestamp_ntz, "
    "bed_rate_per_day decimal(10,2), bed_notes string, created_by string, created_at timestamp_ntz not null, "
    "updated_by string, updated_at timestamp_ntz not null",
    ("bed_id",), (("tenant_id", "room_id", "bed_number"),), defaults={"bed_status": "'available'"},
    enums={"bed_status": BED_STATUS},
    foreign_keys=(_tenant_fk(), _fk("room", ["room_id"], "room", ["room_id"], "CASCADE", "CASCADE")),
))

_add(TableSpec(
    "bed_history",
    "history_id bigint not null, tenant_id string not null, bed_id bigint not null, patient_mrid string not null, "
    "bill_uuid string, action_type string not null, action_timestamp timestamp_ntz not null, action_by int, "
    "action_notes string",
    ("history_id",), enums={"action_type": BED_ACTION},
    foreign_keys=(_tenant_fk(), _fk("bed", ["bed_id"], "bed", ["bed_id"], "CASCADE", "CASCADE")),
))

_add(TableSpec(
    "tenant_config",
    "config_id bigint not null, tenant_id string not null, config_category string not null, "
    "config_key string not null, config_value string, is_active int, is_encrypted int, value_type string, "
    "description string, created_at timestamp_ntz, updated_at timestamp_ntz, created_by int, updated_by int",
    ("config_id",), (("tenant_id", "config_category", "config_key"),),
    defaults={"is_active": "1", "is_encrypted": "0", "value_type": "'string'"}, enums={"value_type": VALUE_TYPE},
    foreign_keys=(_tenant_fk("RESTRICT"),),
))

_add(TableSpec(
    "tenant_usage",
    "usage_id bigint not null, tenant_id string not null, usage_period date not null, total_users int, "
    "active_users int, total_patients int, new_patients_this_month int, storage_used_bytes bigint, "
    "storage_used_gb decimal(10,2), api_calls_count int, appointments_created int, bills_created int, "
    "prescriptions_created int, lab_reports_created int, calculated_at timestamp_ntz, updated_at timestamp_ntz",
    ("usage_id",), (("tenant_id", "usage_period"),), foreign_keys=(_tenant_fk(),),
))

_add(TableSpec(
    "campaign_triggers",
    "trigger_id bigint not null, tenant_id string not null, campaign_id bigint not null, "
    "trigger_event string not null, trigger_conditions string, is_active int, created_at timestamp_ntz not null, "
    "updated_at timestamp_ntz not null",
    ("trigger_id",), defaults={"is_active": "1"}, json_columns=("trigger_conditions",),
    foreign_keys=(_tenant_fk(), _fk("campaign", ["campaign_id"], "campaign", ["campaign_id"], "CASCADE", "CASCADE")),
))

_add(TableSpec(
    "campaign_log",
    "log_id bigint not null, tenant_id string not null, campaign_id bigint not null, contact_id string not null, "
    "status string, error_message string, attempt_count int, channel_type string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz",
    ("log_id",), enums={"status": LOG_STATUS, "channel_type": CAMPAIGN_CHANNEL},
    foreign_keys=(_tenant_fk(), _fk("campaign", ["campaign_id"], "campaign", ["campaign_id"], "CASCADE", "CASCADE")),
))

_add(TableSpec(
    "payment_transaction",
    "transaction_id bigint not null, tenant_id string not null, subscription_id bigint, "
    "amount decimal(10,2) not null, claimed_amount decimal(10,2), verified_amount decimal(10,2), "
    "currency string, payment_method string, receipt_reference string, status string, "
    "created_at timestamp_ntz not null, verified_at timestamp_ntz",
    ("transaction_id",),
    foreign_keys=(_tenant_fk(),
                  _fk("subscription", ["subscription_id"], "tenant_subscription", ["subscription_id"],
                      "SET NULL", "CASCADE")),
))


# Tables present in a warehouse export of the hospital system.
CORE_TABLES = (
    "tenant", "subscription_plan", "tenant_subscription", "patient", "slip", "bill", "medicine",
    "pharmacy_stock", "pharmacy_dispensing", "purchase_orders", "campaign", "campaign_queue",
)


def spec(name: str) -> TableSpec:
    return SPECS[name]
