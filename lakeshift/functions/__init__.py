"""Column expressions shared by the operators; all run inside the JVM except
:func:`lakeshift.functions.json.is_strict_json`, an Arrow-batched validator."""
