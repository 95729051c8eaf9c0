SELECT percentage || ' %' AS discount_label, discount_name FROM ${card_percentages} WHERE percentage <> '0'
