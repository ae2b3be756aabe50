-- Day number, weekday, month and year in Spanish.
SELECT order_date, strftime(order_date, '%d') || ' ' || list_extract(['lunes','martes','miércoles','jueves','viernes','sábado','domingo'], isodow(order_date)) || ', ' || list_extract(['enero','febrero','marzo','abril','mayo','junio','julio','agosto','setiembre','octubre','noviembre','diciembre'], month(order_date)) || ' ' || lpad(CAST(year(order_date) AS VARCHAR), 4, '0') AS custom_label FROM order_lines
