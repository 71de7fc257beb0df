"""Sources and sinks: table readers, the inbox file gate and staging, layered run storage."""
