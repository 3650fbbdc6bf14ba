"""Purchase and spend model fitting on all customers, with validation and uncertainty estimates."""
