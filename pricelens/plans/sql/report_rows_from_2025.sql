-- Report history rows from 2025 on.
SELECT * FROM dq_report_history WHERE date_checked >= DATE '2025-01-01'
