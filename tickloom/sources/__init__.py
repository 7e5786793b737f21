"""Sources and sinks: file systems, SQL databases, the quote topic and quote providers."""
