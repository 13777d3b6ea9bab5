-- Populated, NULL and empty-text counts per table column.
SELECT 'employer' AS table_name, 'customer_id' AS column_name, COUNT(*) AS rows, COUNT("customer_id") AS populated, COUNT(*) - COUNT("customer_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("customer_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'abn' AS column_name, COUNT(*) AS rows, COUNT("abn") AS populated, COUNT(*) - COUNT("abn") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("abn")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'acn' AS column_name, COUNT(*) AS rows, COUNT("acn") AS populated, COUNT(*) - COUNT("acn") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("acn")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'trading_name' AS column_name, COUNT(*) AS rows, COUNT("trading_name") AS populated, COUNT(*) - COUNT("trading_name") AS nulls, COUNT(*) FILTER (WHERE trim("trading_name") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("trading_name")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'wsr_type_code' AS column_name, COUNT(*) AS rows, COUNT("wsr_type_code") AS populated, COUNT(*) - COUNT("wsr_type_code") AS nulls, COUNT(*) FILTER (WHERE trim("wsr_type_code") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("wsr_type_code")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'employer_type_code' AS column_name, COUNT(*) AS rows, COUNT("employer_type_code") AS populated, COUNT(*) - COUNT("employer_type_code") AS nulls, COUNT(*) FILTER (WHERE trim("employer_type_code") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("employer_type_code")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'first_employed_workers_date' AS column_name, COUNT(*) AS rows, COUNT("first_employed_workers_date") AS populated, COUNT(*) - COUNT("first_employed_workers_date") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("first_employed_workers_date")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'employer_status_code' AS column_name, COUNT(*) AS rows, COUNT("employer_status_code") AS populated, COUNT(*) - COUNT("employer_status_code") AS nulls, COUNT(*) FILTER (WHERE trim("employer_status_code") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("employer_status_code")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'employer_reason_code' AS column_name, COUNT(*) AS rows, COUNT("employer_reason_code") AS populated, COUNT(*) - COUNT("employer_reason_code") AS nulls, COUNT(*) FILTER (WHERE trim("employer_reason_code") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("employer_reason_code")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'owner_perform_tradework' AS column_name, COUNT(*) AS rows, COUNT("owner_perform_tradework") AS populated, COUNT(*) - COUNT("owner_perform_tradework") AS nulls, COUNT(*) FILTER (WHERE trim("owner_perform_tradework") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("owner_perform_tradework")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'employment_start_date' AS column_name, COUNT(*) AS rows, COUNT("employment_start_date") AS populated, COUNT(*) - COUNT("employment_start_date") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("employment_start_date")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'address_id' AS column_name, COUNT(*) AS rows, COUNT("address_id") AS populated, COUNT(*) - COUNT("address_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("address_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'postal_address_id' AS column_name, COUNT(*) AS rows, COUNT("postal_address_id") AS populated, COUNT(*) - COUNT("postal_address_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("postal_address_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'email_address' AS column_name, COUNT(*) AS rows, COUNT("email_address") AS populated, COUNT(*) - COUNT("email_address") AS nulls, COUNT(*) FILTER (WHERE trim("email_address") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("email_address")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'telephone1_no' AS column_name, COUNT(*) AS rows, COUNT("telephone1_no") AS populated, COUNT(*) - COUNT("telephone1_no") AS nulls, COUNT(*) FILTER (WHERE trim("telephone1_no") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("telephone1_no")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'employer' AS table_name, 'mobile_phone_no' AS column_name, COUNT(*) AS rows, COUNT("mobile_phone_no") AS populated, COUNT(*) - COUNT("mobile_phone_no") AS nulls, COUNT(*) FILTER (WHERE trim("mobile_phone_no") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("mobile_phone_no")) * 100.0 / COUNT(*), 2) AS null_pct FROM employer
UNION ALL
SELECT 'worker' AS table_name, 'customer_id' AS column_name, COUNT(*) AS rows, COUNT("customer_id") AS populated, COUNT(*) - COUNT("customer_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("customer_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'person_id' AS column_name, COUNT(*) AS rows, COUNT("person_id") AS populated, COUNT(*) - COUNT("person_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("person_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'first_name' AS column_name, COUNT(*) AS rows, COUNT("first_name") AS populated, COUNT(*) - COUNT("first_name") AS nulls, COUNT(*) FILTER (WHERE trim("first_name") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("first_name")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'surname' AS column_name, COUNT(*) AS rows, COUNT("surname") AS populated, COUNT(*) - COUNT("surname") AS nulls, COUNT(*) FILTER (WHERE trim("surname") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("surname")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'date_of_birth' AS column_name, COUNT(*) AS rows, COUNT("date_of_birth") AS populated, COUNT(*) - COUNT("date_of_birth") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("date_of_birth")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'language_code' AS column_name, COUNT(*) AS rows, COUNT("language_code") AS populated, COUNT(*) - COUNT("language_code") AS nulls, COUNT(*) FILTER (WHERE trim("language_code") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("language_code")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'title_code' AS column_name, COUNT(*) AS rows, COUNT("title_code") AS populated, COUNT(*) - COUNT("title_code") AS nulls, COUNT(*) FILTER (WHERE trim("title_code") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("title_code")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'gender_code' AS column_name, COUNT(*) AS rows, COUNT("gender_code") AS populated, COUNT(*) - COUNT("gender_code") AS nulls, COUNT(*) FILTER (WHERE trim("gender_code") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("gender_code")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'union_delegate_code' AS column_name, COUNT(*) AS rows, COUNT("union_delegate_code") AS populated, COUNT(*) - COUNT("union_delegate_code") AS nulls, COUNT(*) FILTER (WHERE trim("union_delegate_code") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("union_delegate_code")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'worker_status_id' AS column_name, COUNT(*) AS rows, COUNT("worker_status_id") AS populated, COUNT(*) - COUNT("worker_status_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("worker_status_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'address_id' AS column_name, COUNT(*) AS rows, COUNT("address_id") AS populated, COUNT(*) - COUNT("address_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("address_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'postal_address_id' AS column_name, COUNT(*) AS rows, COUNT("postal_address_id") AS populated, COUNT(*) - COUNT("postal_address_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("postal_address_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'email_address' AS column_name, COUNT(*) AS rows, COUNT("email_address") AS populated, COUNT(*) - COUNT("email_address") AS nulls, COUNT(*) FILTER (WHERE trim("email_address") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("email_address")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'telephone1_no' AS column_name, COUNT(*) AS rows, COUNT("telephone1_no") AS populated, COUNT(*) - COUNT("telephone1_no") AS nulls, COUNT(*) FILTER (WHERE trim("telephone1_no") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("telephone1_no")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'telephone2_no' AS column_name, COUNT(*) AS rows, COUNT("telephone2_no") AS populated, COUNT(*) - COUNT("telephone2_no") AS nulls, COUNT(*) FILTER (WHERE trim("telephone2_no") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("telephone2_no")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'worker' AS table_name, 'mobile_phone_no' AS column_name, COUNT(*) AS rows, COUNT("mobile_phone_no") AS populated, COUNT(*) - COUNT("mobile_phone_no") AS nulls, COUNT(*) FILTER (WHERE trim("mobile_phone_no") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("mobile_phone_no")) * 100.0 / COUNT(*), 2) AS null_pct FROM worker
UNION ALL
SELECT 'address' AS table_name, 'address_id' AS column_name, COUNT(*) AS rows, COUNT("address_id") AS populated, COUNT(*) - COUNT("address_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("address_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM address
UNION ALL
SELECT 'address' AS table_name, 'street' AS column_name, COUNT(*) AS rows, COUNT("street") AS populated, COUNT(*) - COUNT("street") AS nulls, COUNT(*) FILTER (WHERE trim("street") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("street")) * 100.0 / COUNT(*), 2) AS null_pct FROM address
UNION ALL
SELECT 'address' AS table_name, 'street2' AS column_name, COUNT(*) AS rows, COUNT("street2") AS populated, COUNT(*) - COUNT("street2") AS nulls, COUNT(*) FILTER (WHERE trim("street2") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("street2")) * 100.0 / COUNT(*), 2) AS null_pct FROM address
UNION ALL
SELECT 'address' AS table_name, 'suburb' AS column_name, COUNT(*) AS rows, COUNT("suburb") AS populated, COUNT(*) - COUNT("suburb") AS nulls, COUNT(*) FILTER (WHERE trim("suburb") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("suburb")) * 100.0 / COUNT(*), 2) AS null_pct FROM address
UNION ALL
SELECT 'address' AS table_name, 'state' AS column_name, COUNT(*) AS rows, COUNT("state") AS populated, COUNT(*) - COUNT("state") AS nulls, COUNT(*) FILTER (WHERE trim("state") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("state")) * 100.0 / COUNT(*), 2) AS null_pct FROM address
UNION ALL
SELECT 'address' AS table_name, 'postcode' AS column_name, COUNT(*) AS rows, COUNT("postcode") AS populated, COUNT(*) - COUNT("postcode") AS nulls, COUNT(*) FILTER (WHERE trim("postcode") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("postcode")) * 100.0 / COUNT(*), 2) AS null_pct FROM address
UNION ALL
SELECT 'address' AS table_name, 'country_code' AS column_name, COUNT(*) AS rows, COUNT("country_code") AS populated, COUNT(*) - COUNT("country_code") AS nulls, COUNT(*) FILTER (WHERE trim("country_code") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("country_code")) * 100.0 / COUNT(*), 2) AS null_pct FROM address
UNION ALL
SELECT 'employment_period' AS table_name, 'employment_period_id' AS column_name, COUNT(*) AS rows, COUNT("employment_period_id") AS populated, COUNT(*) - COUNT("employment_period_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("employment_period_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM employment_period
UNION ALL
SELECT 'employment_period' AS table_name, 'worker_id' AS column_name, COUNT(*) AS rows, COUNT("worker_id") AS populated, COUNT(*) - COUNT("worker_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("worker_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM employment_period
UNION ALL
SELECT 'employment_period' AS table_name, 'employer_id' AS column_name, COUNT(*) AS rows, COUNT("employer_id") AS populated, COUNT(*) - COUNT("employer_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("employer_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM employment_period
UNION ALL
SELECT 'employment_period' AS table_name, 'effective_from_date' AS column_name, COUNT(*) AS rows, COUNT("effective_from_date") AS populated, COUNT(*) - COUNT("effective_from_date") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("effective_from_date")) * 100.0 / COUNT(*), 2) AS null_pct FROM employment_period
UNION ALL
SELECT 'employment_period' AS table_name, 'effective_to_date' AS column_name, COUNT(*) AS rows, COUNT("effective_to_date") AS populated, COUNT(*) - COUNT("effective_to_date") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("effective_to_date")) * 100.0 / COUNT(*), 2) AS null_pct FROM employment_period
UNION ALL
SELECT 'service' AS table_name, 'service_id' AS column_name, COUNT(*) AS rows, COUNT("service_id") AS populated, COUNT(*) - COUNT("service_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("service_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM service
UNION ALL
SELECT 'service' AS table_name, 'wsr_id' AS column_name, COUNT(*) AS rows, COUNT("wsr_id") AS populated, COUNT(*) - COUNT("wsr_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("wsr_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM service
UNION ALL
SELECT 'service' AS table_name, 'worker' AS column_name, COUNT(*) AS rows, COUNT("worker") AS populated, COUNT(*) - COUNT("worker") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("worker")) * 100.0 / COUNT(*), 2) AS null_pct FROM service
UNION ALL
SELECT 'service' AS table_name, 'period_end' AS column_name, COUNT(*) AS rows, COUNT("period_end") AS populated, COUNT(*) - COUNT("period_end") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("period_end")) * 100.0 / COUNT(*), 2) AS null_pct FROM service
UNION ALL
SELECT 'service' AS table_name, 'days_worked' AS column_name, COUNT(*) AS rows, COUNT("days_worked") AS populated, COUNT(*) - COUNT("days_worked") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("days_worked")) * 100.0 / COUNT(*), 2) AS null_pct FROM service
UNION ALL
SELECT 'service' AS table_name, 'wages' AS column_name, COUNT(*) AS rows, COUNT("wages") AS populated, COUNT(*) - COUNT("wages") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("wages")) * 100.0 / COUNT(*), 2) AS null_pct FROM service
UNION ALL
SELECT 'service' AS table_name, 'created_when' AS column_name, COUNT(*) AS rows, COUNT("created_when") AS populated, COUNT(*) - COUNT("created_when") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("created_when")) * 100.0 / COUNT(*), 2) AS null_pct FROM service
UNION ALL
SELECT 'wsr' AS table_name, 'wsr_id' AS column_name, COUNT(*) AS rows, COUNT("wsr_id") AS populated, COUNT(*) - COUNT("wsr_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("wsr_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM wsr
UNION ALL
SELECT 'wsr' AS table_name, 'employer_id' AS column_name, COUNT(*) AS rows, COUNT("employer_id") AS populated, COUNT(*) - COUNT("employer_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("employer_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM wsr
UNION ALL
SELECT 'wsr' AS table_name, 'date_received' AS column_name, COUNT(*) AS rows, COUNT("date_received") AS populated, COUNT(*) - COUNT("date_received") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("date_received")) * 100.0 / COUNT(*), 2) AS null_pct FROM wsr
UNION ALL
SELECT 'wsr' AS table_name, 'event_type_code' AS column_name, COUNT(*) AS rows, COUNT("event_type_code") AS populated, COUNT(*) - COUNT("event_type_code") AS nulls, COUNT(*) FILTER (WHERE trim("event_type_code") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("event_type_code")) * 100.0 / COUNT(*), 2) AS null_pct FROM wsr
UNION ALL
SELECT 'wsr' AS table_name, 'employer_days' AS column_name, COUNT(*) AS rows, COUNT("employer_days") AS populated, COUNT(*) - COUNT("employer_days") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("employer_days")) * 100.0 / COUNT(*), 2) AS null_pct FROM wsr
UNION ALL
SELECT 'wsr' AS table_name, 'employer_total_wages' AS column_name, COUNT(*) AS rows, COUNT("employer_total_wages") AS populated, COUNT(*) - COUNT("employer_total_wages") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("employer_total_wages")) * 100.0 / COUNT(*), 2) AS null_pct FROM wsr
UNION ALL
SELECT 'wsr' AS table_name, 'period_start' AS column_name, COUNT(*) AS rows, COUNT("period_start") AS populated, COUNT(*) - COUNT("period_start") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("period_start")) * 100.0 / COUNT(*), 2) AS null_pct FROM wsr
UNION ALL
SELECT 'wsr' AS table_name, 'period_end' AS column_name, COUNT(*) AS rows, COUNT("period_end") AS populated, COUNT(*) - COUNT("period_end") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("period_end")) * 100.0 / COUNT(*), 2) AS null_pct FROM wsr
UNION ALL
SELECT 'wsr' AS table_name, 'contribution_amount' AS column_name, COUNT(*) AS rows, COUNT("contribution_amount") AS populated, COUNT(*) - COUNT("contribution_amount") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("contribution_amount")) * 100.0 / COUNT(*), 2) AS null_pct FROM wsr
UNION ALL
SELECT 'invoice_line' AS table_name, 'invoice_detail_id' AS column_name, COUNT(*) AS rows, COUNT("invoice_detail_id") AS populated, COUNT(*) - COUNT("invoice_detail_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("invoice_detail_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM invoice_line
UNION ALL
SELECT 'invoice_line' AS table_name, 'invoice_id' AS column_name, COUNT(*) AS rows, COUNT("invoice_id") AS populated, COUNT(*) - COUNT("invoice_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("invoice_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM invoice_line
UNION ALL
SELECT 'invoice_line' AS table_name, 'customer_id' AS column_name, COUNT(*) AS rows, COUNT("customer_id") AS populated, COUNT(*) - COUNT("customer_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("customer_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM invoice_line
UNION ALL
SELECT 'invoice_line' AS table_name, 'wsr_period' AS column_name, COUNT(*) AS rows, COUNT("wsr_period") AS populated, COUNT(*) - COUNT("wsr_period") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("wsr_period")) * 100.0 / COUNT(*), 2) AS null_pct FROM invoice_line
UNION ALL
SELECT 'invoice_line' AS table_name, 'payment_due_date' AS column_name, COUNT(*) AS rows, COUNT("payment_due_date") AS populated, COUNT(*) - COUNT("payment_due_date") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("payment_due_date")) * 100.0 / COUNT(*), 2) AS null_pct FROM invoice_line
UNION ALL
SELECT 'invoice_line' AS table_name, 'wsr_id' AS column_name, COUNT(*) AS rows, COUNT("wsr_id") AS populated, COUNT(*) - COUNT("wsr_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("wsr_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM invoice_line
UNION ALL
SELECT 'invoice_line' AS table_name, 'amount' AS column_name, COUNT(*) AS rows, COUNT("amount") AS populated, COUNT(*) - COUNT("amount") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("amount")) * 100.0 / COUNT(*), 2) AS null_pct FROM invoice_line
UNION ALL
SELECT 'invoice_line' AS table_name, 'status_code' AS column_name, COUNT(*) AS rows, COUNT("status_code") AS populated, COUNT(*) - COUNT("status_code") AS nulls, COUNT(*) FILTER (WHERE trim("status_code") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("status_code")) * 100.0 / COUNT(*), 2) AS null_pct FROM invoice_line
UNION ALL
SELECT 'adjustment' AS table_name, 'adjustment_id' AS column_name, COUNT(*) AS rows, COUNT("adjustment_id") AS populated, COUNT(*) - COUNT("adjustment_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("adjustment_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM adjustment
UNION ALL
SELECT 'adjustment' AS table_name, 'employer_id' AS column_name, COUNT(*) AS rows, COUNT("employer_id") AS populated, COUNT(*) - COUNT("employer_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("employer_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM adjustment
UNION ALL
SELECT 'adjustment' AS table_name, 'wsr_id' AS column_name, COUNT(*) AS rows, COUNT("wsr_id") AS populated, COUNT(*) - COUNT("wsr_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("wsr_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM adjustment
UNION ALL
SELECT 'adjustment' AS table_name, 'statutory_interest' AS column_name, COUNT(*) AS rows, COUNT("statutory_interest") AS populated, COUNT(*) - COUNT("statutory_interest") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("statutory_interest")) * 100.0 / COUNT(*), 2) AS null_pct FROM adjustment
UNION ALL
SELECT 'visit_member' AS table_name, 'field_officer_visit_id' AS column_name, COUNT(*) AS rows, COUNT("field_officer_visit_id") AS populated, COUNT(*) - COUNT("field_officer_visit_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("field_officer_visit_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM visit_member
UNION ALL
SELECT 'visit_member' AS table_name, 'customer_id' AS column_name, COUNT(*) AS rows, COUNT("customer_id") AS populated, COUNT(*) - COUNT("customer_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("customer_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM visit_member
UNION ALL
SELECT 'visit_member' AS table_name, 'assigned_to' AS column_name, COUNT(*) AS rows, COUNT("assigned_to") AS populated, COUNT(*) - COUNT("assigned_to") AS nulls, COUNT(*) FILTER (WHERE trim("assigned_to") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("assigned_to")) * 100.0 / COUNT(*), 2) AS null_pct FROM visit_member
UNION ALL
SELECT 'visit_member' AS table_name, 'visit_created_when' AS column_name, COUNT(*) AS rows, COUNT("visit_created_when") AS populated, COUNT(*) - COUNT("visit_created_when") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("visit_created_when")) * 100.0 / COUNT(*), 2) AS null_pct FROM visit_member
UNION ALL
SELECT 'visit_member' AS table_name, 'created_when' AS column_name, COUNT(*) AS rows, COUNT("created_when") AS populated, COUNT(*) - COUNT("created_when") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("created_when")) * 100.0 / COUNT(*), 2) AS null_pct FROM visit_member
UNION ALL
SELECT 'staff' AS table_name, 'userid' AS column_name, COUNT(*) AS rows, COUNT("userid") AS populated, COUNT(*) - COUNT("userid") AS nulls, COUNT(*) FILTER (WHERE trim("userid") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("userid")) * 100.0 / COUNT(*), 2) AS null_pct FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'user_name' AS column_name, COUNT(*) AS rows, COUNT("user_name") AS populated, COUNT(*) - COUNT("user_name") AS nulls, COUNT(*) FILTER (WHERE trim("user_name") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("user_name")) * 100.0 / COUNT(*), 2) AS null_pct FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'is_active' AS column_name, COUNT(*) AS rows, COUNT("is_active") AS populated, COUNT(*) - COUNT("is_active") AS nulls, COUNT(*) FILTER (WHERE trim("is_active") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("is_active")) * 100.0 / COUNT(*), 2) AS null_pct FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'job_title' AS column_name, COUNT(*) AS rows, COUNT("job_title") AS populated, COUNT(*) - COUNT("job_title") AS nulls, COUNT(*) FILTER (WHERE trim("job_title") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("job_title")) * 100.0 / COUNT(*), 2) AS null_pct FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'mobile_phone_no' AS column_name, COUNT(*) AS rows, COUNT("mobile_phone_no") AS populated, COUNT(*) - COUNT("mobile_phone_no") AS nulls, COUNT(*) FILTER (WHERE trim("mobile_phone_no") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("mobile_phone_no")) * 100.0 / COUNT(*), 2) AS null_pct FROM staff
UNION ALL
SELECT 'code' AS table_name, 'code_set_id' AS column_name, COUNT(*) AS rows, COUNT("code_set_id") AS populated, COUNT(*) - COUNT("code_set_id") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("code_set_id")) * 100.0 / COUNT(*), 2) AS null_pct FROM code
UNION ALL
SELECT 'code' AS table_name, 'code_set_name' AS column_name, COUNT(*) AS rows, COUNT("code_set_name") AS populated, COUNT(*) - COUNT("code_set_name") AS nulls, COUNT(*) FILTER (WHERE trim("code_set_name") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("code_set_name")) * 100.0 / COUNT(*), 2) AS null_pct FROM code
UNION ALL
SELECT 'code' AS table_name, 'value' AS column_name, COUNT(*) AS rows, COUNT("value") AS populated, COUNT(*) - COUNT("value") AS nulls, COUNT(*) FILTER (WHERE trim("value") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("value")) * 100.0 / COUNT(*), 2) AS null_pct FROM code
UNION ALL
SELECT 'code' AS table_name, 'description' AS column_name, COUNT(*) AS rows, COUNT("description") AS populated, COUNT(*) - COUNT("description") AS nulls, COUNT(*) FILTER (WHERE trim("description") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("description")) * 100.0 / COUNT(*), 2) AS null_pct FROM code
UNION ALL
SELECT 'registry' AS table_name, 'australian_business_number' AS column_name, COUNT(*) AS rows, COUNT("australian_business_number") AS populated, COUNT(*) - COUNT("australian_business_number") AS nulls, COUNT(*) FILTER (WHERE trim("australian_business_number") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("australian_business_number")) * 100.0 / COUNT(*), 2) AS null_pct FROM registry
UNION ALL
SELECT 'registry' AS table_name, 'abn_registration_date_of_effect' AS column_name, COUNT(*) AS rows, COUNT("abn_registration_date_of_effect") AS populated, COUNT(*) - COUNT("abn_registration_date_of_effect") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("abn_registration_date_of_effect")) * 100.0 / COUNT(*), 2) AS null_pct FROM registry
UNION ALL
SELECT 'registry' AS table_name, 'abn_status' AS column_name, COUNT(*) AS rows, COUNT("abn_status") AS populated, COUNT(*) - COUNT("abn_status") AS nulls, COUNT(*) FILTER (WHERE trim("abn_status") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("abn_status")) * 100.0 / COUNT(*), 2) AS null_pct FROM registry
UNION ALL
SELECT 'registry' AS table_name, 'main_industry_class' AS column_name, COUNT(*) AS rows, COUNT("main_industry_class") AS populated, COUNT(*) - COUNT("main_industry_class") AS nulls, COUNT(*) FILTER (WHERE trim("main_industry_class") = '')::BIGINT AS empty, round((COUNT(*) - COUNT("main_industry_class")) * 100.0 / COUNT(*), 2) AS null_pct FROM registry
UNION ALL
SELECT 'registry' AS table_name, 'main_industry_class_code' AS column_name, COUNT(*) AS rows, COUNT("main_industry_class_code") AS populated, COUNT(*) - COUNT("main_industry_class_code") AS nulls, 0::BIGINT AS empty, round((COUNT(*) - COUNT("main_industry_class_code")) * 100.0 / COUNT(*), 2) AS null_pct FROM registry
