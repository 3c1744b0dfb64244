"""Site-wide settings of the comparison site: hosts, routes and id codes.

These values describe the site the reports are about. Jobs take them as
arguments with these defaults, so another site only overrides them.
"""

from __future__ import annotations

#: Host prefixed to CMS page paths to form a page link.
PAGE_HOST = "https://compare.example"

#: Host used in product-page links of the change details.
PRODUCT_HOST = "compare.example"

#: CMS component properties that hold a product type.
TYPE_PROPS = (81, 381)

#: CMS component properties that hold a product id (as text).
ID_PROPS = (83, 382)

#: Product types never listed in the page-listings inventory.
LISTING_EXCLUDED_TYPES = ("Electricity", "PrepaidTravelCard", "HomeLoanBrokerReferral")

#: Internal product type and link field left out of change reports.
CHANGE_EXCLUDED_TYPE = "MppTab"
CHANGE_EXCLUDED_FIELD = "gts"

#: Pages updated fewer than this many days before the run date are fresh.
FRESH_DAYS = 180

#: Path prefix (any case) of best-of pages, which always count as fresh.
BEST_PAGE_PREFIX = "/best"

#: Recency scores given to fresh and stale pages.
FRESH_SCORE = 3
STALE_SCORE = 1

#: Value of the worklist's live-link column until links are checked.
GTS_LIVE_DEFAULT = "tbc"
#: The flag on the worklist of monetised products, which all have a live link.
GTS_LIVE_MONETISED = "yes"

#: Product-page routes, per product type, of the current product pages.
PRODUCT_PAGE_ROUTES = {
    "HomeLoan": "/home-loans/information",
    "TermDeposit": "/term-deposits/information",
    "SavingsAccount": "/savings-accounts/information",
    "BankAccount": "/bank-accounts/information",
    "PersonalLoan": "/personal-loans/information",
    "CreditCard": "/credit-cards/information",
    "CarInsurance": "/car-insurance/information",
    "HomeInsurance": "/home-insurance/information",
    "TravelInsurance": "/travel-insurance/information",
    "PetInsurance": "/pet-insurance/information",
    "ShareAccount": "/share-trading/information",
    "PrepaidTravelCard": "/travel-money/prepaid-travel-cards",
    "MarginLoan": "/margin-loans",
    "BusinessLoan": "/small-business/business-loans/information",
}

#: Product types whose page is a single landing page with no provider part.
LANDING_PAGE_ROUTES = {
    "InternationalMoneyTransfer": "/international-money-transfer",
}

#: Legacy deep-link routes: provider, group and product id follow the route.
DEEP_LINK_ROUTES = {
    "HomeLoan": "/home-loans/information",
    "TermDeposit": "/term-deposits/information",
    "SavingsAccount": "/savings-accounts/information",
    "BankAccount": "/bank-accounts/information",
    "PersonalLoan": "/personal-loans/information",
    "CreditCard": "/credit-cards/information",
    "CarInsurance": "/insurance/car-insurance",
    "HomeInsurance": "/insurance/home-insurance",
    "TravelInsurance": "/insurance/travel-insurance",
    "ShareAccount": "/share-trading",
    "PrepaidTravelCard": "/travel-money/prepaid-travel-cards",
    "MarginLoan": "/margin-loans",
    "BusinessLoan": "/small-business/business-loans/information",
}

#: Legacy deep-link routes that stop at the provider slug.
DEEP_LINK_PROVIDER_ROUTES = {
    "PetInsurance": "/insurance/pet-insurance",
    "InternationalMoneyTransfer": "/international-money-transfer/resources/providers",
}

#: Page-view channels, as stored in ``click_log.sub_channel``.
SEARCH_CHANNELS = ("Search(Google)", "Search(Bing)")
ORGANIC_DIRECT_CHANNELS = ("Organic", "Direct")
#: Channels not counted as "other paid". The two named search channels are
#: deliberately absent, so they count both as search and as other paid.
NOT_PAID_CHANNELS = ("Organic", "Direct", "Search")

#: Click-log sources.
CLICK_SOURCE = "gts"
PAGE_VIEW_SOURCE = "ga"

#: Report metric names, in the order a spec may list them.
METRICS = ("Clicks", "Apps", "Spend")

#: Report levels a click-report spec may use.
REPORT_LEVELS = ("type", "product", "regex")

#: Header used for subtotal columns of click reports.
TOTAL_LABEL = "TOTAL"
