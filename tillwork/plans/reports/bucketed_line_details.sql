SELECT * FROM ${billed_line_details}
