SELECT DISTINCT kit.id AS kit_product_id, kit.product_number AS kit_product_number,
       kit.edi_number AS kit_edi_number, kit.description AS kit_description,
       part.id AS component_product_id, part.product_number AS component_product_number,
       part.edi_number AS component_edi_number, part.description AS component_description,
       line.quantity AS required_quantity, (part.product_number IS NOT NULL)::INT AS resolved
FROM product AS kit
LEFT JOIN product_component AS line ON line.product_id = kit.id
LEFT JOIN product AS part ON part.id = line.component_product_id
WHERE NOT starts_with(kit.product_number, 'ZPB') AND kit.id IN (SELECT product_id FROM ${kits})
