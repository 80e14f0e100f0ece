"""Name → job function, for the tests."""

from billforge.plans import assurance, billing, documents, files, ledger, reports, streams

JOBS = {
    "classify_charges": ledger.classify_charges,
    "invoice_rollup": ledger.invoice_rollup,
    "reconcile_invoices": ledger.reconcile_invoices,
    "select_period_bills": billing.select_period_bills,
    "missing_voice_bills": billing.missing_voice_bills,
    "new_invoices": billing.new_invoices,
    "effective_discounts": billing.effective_discounts,
    "vat_rate_as_of": billing.vat_rate_as_of,
    "eligible_accounts": billing.eligible_accounts,
    "account_discounts": billing.account_discounts,
    "lead_account_discounts": billing.lead_account_discounts,
    "discount_slots": billing.discount_slots,
    "rental_vat": billing.rental_vat,
    "post_credit_notes": billing.post_credit_notes,
    "allocate_volume_discount": billing.allocate_volume_discount,
    "voice_numbers": billing.voice_numbers,
    "group_period_billing": billing.group_period_billing,
    "voice_usage": reports.voice_usage,
    "voice_rentals": reports.voice_rentals,
    "voice_call_charges": reports.voice_call_charges,
    "voice_easy_usage": reports.voice_easy_usage,
    "voice_installs": reports.voice_installs,
    "voice_callink": reports.voice_callink,
    "voice_vpn": reports.voice_vpn,
    "voice_sundry": reports.voice_sundry,
    "voice_authcodes": reports.voice_authcodes,
    "voice_specials": reports.voice_specials,
    "voice_source_discounts": reports.voice_source_discounts,
    "voice_easy_quarterly": reports.voice_easy_quarterly,
    "circuit_installs": reports.circuit_installs,
    "circuit_sundry": reports.circuit_sundry,
    "circuit_rentals": reports.circuit_rentals,
    "check_invoice_file": files.check_invoice_file,
    "read_invoice_file": files.read_invoice_file,
    "file_invoice_totals": files.file_invoice_totals,
    "unmapped_file_blocks": files.unmapped_file_blocks,
    "parse_charge_file_name": files.parse_charge_file_name,
    "validate_charge_lines": files.validate_charge_lines,
    "accept_charge_files": files.accept_charge_files,
    "check_file_sequence": files.check_file_sequence,
    "validate_rental_update": files.validate_rental_update,
    "reconcile_rentals": files.reconcile_rentals,
    "read_transfer_manifest": files.read_transfer_manifest,
    "build_transfer_manifest": files.build_transfer_manifest,
    "select_call_rows": files.select_call_rows,
    "to_call_records": files.to_call_records,
    "parse_document_names": documents.parse_document_names,
    "select_attachments": documents.select_attachments,
    "pivot_local_data": billing.pivot_local_data,
    "invoice_delivery_status": assurance.invoice_delivery_status,
    "vat_return": assurance.vat_return,
    "circuit_rental_gaps": assurance.circuit_rental_gaps,
    "ingest_drop_folder": streams.ingest_drop_folder,
}
