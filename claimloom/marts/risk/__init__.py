"""Payment risk scores based on hierarchical condition categories (HCCs)."""
