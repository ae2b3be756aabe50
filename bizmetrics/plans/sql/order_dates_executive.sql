-- Spanish executive date.
SELECT order_date, list_extract(['lunes','martes','miércoles','jueves','viernes','sábado','domingo'], isodow(order_date)) || ' ' || strftime(order_date, '%d') || ', ' || list_extract(['enero','febrero','marzo','abril','mayo','junio','julio','agosto','setiembre','octubre','noviembre','diciembre'], month(order_date)) || ' de ' || lpad(CAST(year(order_date) AS VARCHAR), 4, '0') AS executive_label FROM order_lines
