"""Attribution of conversions to marketing touchpoints."""
