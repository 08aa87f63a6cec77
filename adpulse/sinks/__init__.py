"""Writers: report CSV text, JSON lines, relational tables over JDBC, and text lines."""

__all__ = [
    
    
]
