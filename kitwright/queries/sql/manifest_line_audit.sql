SELECT file_name, line_no, kit_product_number, verdict, file_accepted FROM ${judged_manifest_lines}
