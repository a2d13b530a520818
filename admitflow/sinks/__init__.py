"""Writers: published tables, SQL tables, workbooks and HTML files."""
