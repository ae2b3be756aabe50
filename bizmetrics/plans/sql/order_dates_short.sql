-- Spanish short date.
SELECT order_date,
       list_extract(['lun','mar','mié','jue','vie','sáb','dom'], isodow(order_date)) || ' ' || strftime(order_date, '%d') || '-' ||
       list_extract(['ene','feb','mar','abr','may','jun','jul','ago','set','oct','nov','dic'], month(order_date)) || ' ' || lpad(CAST(year(order_date) AS VARCHAR), 4, '0') AS short_label
FROM order_lines
